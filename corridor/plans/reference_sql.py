"""Reference SQL of the named queries, for checking the Spark jobs on a second engine.

Each constant is one self-contained DuckDB query over the input tables,
registered as views under their own names (trade_flows, tariff_lines, ...).
The statements are written straight from the definitions of the results,
row by row where that is the plainest reading (the tariff fill orders the
rows of a lane and takes the last earlier value), not from the Spark plans,
so agreement between the two is evidence about both.

Intermediate results are common table expressions; ``_query`` puts the ones
a query needs in front of its final SELECT.
"""

from __future__ import annotations

import re

FOCAL = "Canada"

# Common table expressions, in dependency order. {focal} is the focal country.
_STEPS: list[tuple[str, str]] = [
    ("g_excluded", "SELECT DISTINCT country FROM country_groups WHERE group_name = 'excluded'"),
    ("g_union", "SELECT DISTINCT country FROM country_groups WHERE group_name = 'customs_union'"),
    ("g_former", "SELECT DISTINCT country, until_year FROM country_groups WHERE group_name = 'former_member'"),
    ("g_fob", "SELECT DISTINCT country FROM country_groups WHERE group_name = 'fob_reporter'"),
    ("g_bypass", "SELECT DISTINCT country FROM country_groups WHERE group_name = 'bypass'"),
    ("a_flows", "SELECT DISTINCT alias, name FROM country_aliases WHERE source = 'flows'"),
    ("a_tariffs", "SELECT DISTINCT alias, name FROM country_aliases WHERE source = 'tariffs'"),
    ("a_freight", "SELECT DISTINCT alias, name FROM country_aliases WHERE source = 'freight'"),
    (
        "raw_flows",
        """SELECT exporter, importer, batch_year AS year, hs6, hs6_desc, primary_value, kg
        FROM trade_flows
        WHERE TRY_CAST(period AS DOUBLE) = CAST(batch_year AS DOUBLE)""",
    ),
    (
        "clean",
        """SELECT coalesce(ae.name, f.exporter) AS exporter, coalesce(ai.name, f.importer) AS importer,
               f.year, f.hs6, f.hs6_desc, f.primary_value, f.kg
        FROM raw_flows f
        LEFT JOIN a_flows ae ON f.exporter = ae.alias
        LEFT JOIN a_flows ai ON f.importer = ai.alias
        WHERE f.exporter IS NOT NULL AND f.importer IS NOT NULL
          AND f.exporter NOT IN (SELECT country FROM g_excluded)
          AND f.importer NOT IN (SELECT country FROM g_excluded)
          AND f.kg > 0 AND f.primary_value IS NOT NULL""",
    ),
    (
        "rates",
        """SELECT coalesce(ae.name, r.exporter) AS exporter, coalesce(ai.name, r.importer) AS importer,
               r.year, r.hs AS hs4, r.freight
        FROM freight_rates r
        LEFT JOIN a_freight ae ON r.exporter = ae.alias
        LEFT JOIN a_freight ai ON r.importer = ai.alias
        WHERE r.year BETWEEN 2016 AND 2022""",
    ),
    (
        "lines",
        "SELECT line_id, exporter, importer, year, hs, tau FROM tariff_lines WHERE year = batch_year",
    ),
    (
        "lines_renamed",
        """SELECT l.line_id, coalesce(ae.name, l.exporter) AS exporter, coalesce(ai.name, l.importer) AS importer,
               l.year, l.hs, l.tau
        FROM lines l
        LEFT JOIN a_tariffs ae ON l.exporter = ae.alias
        LEFT JOIN a_tariffs ai ON l.importer = ai.alias""",
    ),
    (
        "zeroed",
        """SELECT l.line_id, l.exporter, l.importer, l.year, l.hs,
               CASE WHEN (l.exporter IN (SELECT country FROM g_union) AND l.importer IN (SELECT country FROM g_union))
                      OR (fe.country IS NOT NULL AND l.importer IN (SELECT country FROM g_union) AND l.year < fe.until_year)
                      OR (fi.country IS NOT NULL AND l.exporter IN (SELECT country FROM g_union) AND l.year < fi.until_year)
                    THEN CAST(0 AS DOUBLE) ELSE l.tau END AS tau
        FROM lines_renamed l
        LEFT JOIN g_former fe ON l.exporter = fe.country
        LEFT JOIN g_former fi ON l.importer = fi.country""",
    ),
    (
        "imputed",
        """SELECT z.line_id, z.exporter, z.importer, z.year, z.hs,
               CASE WHEN z.tau IS NULL AND z.importer IN (SELECT country FROM g_union) THEN m.mean_tau
                    ELSE z.tau END AS tau
        FROM zeroed z
        LEFT JOIN (
            SELECT exporter, year, hs, avg(tau) AS mean_tau FROM zeroed
            WHERE importer IN (SELECT country FROM g_union) AND tau IS NOT NULL
            GROUP BY exporter, year, hs
        ) m ON z.exporter = m.exporter AND z.year = m.year AND z.hs = m.hs""",
    ),
    (
        "repaired",
        """SELECT exporter, importer, year, hs AS hs6, tau, line_id FROM (
            SELECT *, row_number() OVER (PARTITION BY exporter, importer, year, hs ORDER BY line_id) AS rn
            FROM imputed) WHERE rn = 1""",
    ),
    (
        "valued",
        """SELECT c.exporter, c.importer, c.year, c.hs6, c.hs6_desc, c.primary_value,
               CASE WHEN c.importer IN (SELECT country FROM g_fob)
                    THEN c.primary_value / nullif(1 - r.freight / CAST(100 AS DOUBLE), 0) - c.primary_value
                    ELSE c.primary_value - (c.primary_value - c.primary_value * (r.freight / CAST(100 AS DOUBLE))) END
                   AS freight,
               t.tau,
               CASE WHEN c.importer IN (SELECT country FROM g_fob) THEN c.primary_value
                    ELSE c.primary_value - c.primary_value * (r.freight / CAST(100 AS DOUBLE)) END AS fob,
               c.kg
        FROM clean c
        JOIN rates r ON r.exporter = c.exporter AND r.importer = c.importer AND r.year = c.year
                    AND r.hs4 = substr(c.hs6, 1, 4) AND r.freight IS NOT NULL
        LEFT JOIN repaired t ON t.exporter = c.exporter AND t.importer = c.importer AND t.year = c.year
                            AND t.hs6 = c.hs6""",
    ),
    (
        "harmonized",
        """SELECT exporter, importer, year, hs6, hs6_desc, primary_value, freight, tau, fob, kg,
               sum(fob) OVER (PARTITION BY exporter, year, hs6) AS exp_prodvalue_toworld,
               sum(kg) OVER (PARTITION BY exporter, year, hs6) AS exp_prodkg_toworld,
               sum(fob) OVER (PARTITION BY importer, year, hs6) AS imp_prodvalue_fromworld,
               sum(kg) OVER (PARTITION BY importer, year, hs6) AS imp_prodkg_fromworld,
               sum(fob) OVER (PARTITION BY exporter, year) AS exp_totalvalue_toworld,
               sum(kg) OVER (PARTITION BY exporter, year) AS exp_totalkg_toworld,
               sum(fob) OVER (PARTITION BY importer, year) AS imp_totalvalue_fromworld,
               sum(kg) OVER (PARTITION BY importer, year) AS imp_totalkg_fromworld,
               sum(fob) OVER (PARTITION BY exporter, importer, year) AS exp_totalvalue_toimp,
               sum(kg) OVER (PARTITION BY exporter, importer, year) AS exp_totalkg_toimp
        FROM valued""",
    ),
    (
        "filled",
        """SELECT *,
               coalesce(tau, fwd, bwd, CAST(0 AS DOUBLE)) / CAST(100 AS DOUBLE) AS tau_fraction,
               CASE WHEN tau IS NOT NULL THEN 'observed' WHEN fwd IS NOT NULL THEN 'forward'
                    WHEN bwd IS NOT NULL THEN 'backward' ELSE 'default' END AS origin
        FROM (
            SELECT *,
                last_value(tau IGNORE NULLS) OVER (
                    PARTITION BY exporter, importer, hs6 ORDER BY year, tau NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fwd,
                first_value(tau IGNORE NULLS) OVER (
                    PARTITION BY exporter, importer, hs6 ORDER BY year, tau NULLS FIRST
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS bwd
            FROM harmonized)""",
    ),
    (
        "final",
        """SELECT exporter, importer, year, hs6, hs6_desc, freight, tau_fraction AS tau, fob, kg,
               exp_prodvalue_toworld, exp_prodkg_toworld, imp_prodvalue_fromworld, imp_prodkg_fromworld,
               exp_totalvalue_toworld, exp_totalkg_toworld, imp_totalvalue_fromworld, imp_totalkg_fromworld,
               exp_totalvalue_toimp, exp_totalkg_toimp
        FROM filled""",
    ),
    (
        "focal_products",
        "SELECT year, hs6, sum(fob) AS fob FROM final WHERE exporter = '{focal}' GROUP BY year, hs6",
    ),
    (
        "focal_headings",
        """SELECT year, substr(hs6, 1, 4) AS hs4, sum(fob) AS fob FROM final WHERE exporter = '{focal}'
        GROUP BY year, substr(hs6, 1, 4)""",
    ),
    (
        "product_rank",
        """SELECT year, hs6, fob,
               CAST(row_number() OVER (PARTITION BY year ORDER BY fob DESC NULLS LAST, hs6) AS INTEGER) AS hs6_rank
        FROM focal_products""",
    ),
    (
        "heading_rank",
        """SELECT year, hs4, fob,
               CAST(row_number() OVER (PARTITION BY year ORDER BY fob DESC NULLS LAST, hs4) AS INTEGER) AS hs4_rank
        FROM focal_headings""",
    ),
    (
        "basket",
        """SELECT year, hs4, fob, basket_rank FROM (
            SELECT year, hs4, fob,
                   CAST(row_number() OVER (PARTITION BY year ORDER BY fob DESC NULLS LAST, hs4) AS INTEGER)
                       AS basket_rank
            FROM focal_headings WHERE hs4 <> '9999')
        WHERE basket_rank <= 30""",
    ),
    (
        "basket_rows",
        """SELECT f.exporter, f.importer, f.year, f.hs6, f.hs6_desc, f.freight, f.tau, f.fob, f.kg,
               substr(f.hs6, 1, 4) AS hs4, f.fob + f.freight AS cif
        FROM final f
        WHERE EXISTS (SELECT 1 FROM basket b WHERE b.year = f.year AND b.hs4 = substr(f.hs6, 1, 4))""",
    ),
    (
        "descriptions",
        """SELECT year, hs6, min(hs6_desc) AS hs6_desc FROM (
            SELECT year, hs6, hs6_desc,
                   rank() OVER (PARTITION BY year, hs6 ORDER BY exporter, importer) AS rk
            FROM basket_rows) WHERE rk = 1
        GROUP BY year, hs6""",
    ),
    (
        "uv6",
        """SELECT exporter, importer, year, hs6, hs4, tau, fob / kg AS fob_kg, freight / kg AS freight_kg,
               cif / kg AS cif_kg
        FROM basket_rows
        WHERE exporter <> importer AND freight IS NOT NULL AND fob / kg > 0 AND cif / kg > 0""",
    ),
    (
        "heading_tariff",
        """SELECT exporter, importer, year, substr(hs6, 1, 4) AS hs4, sum(fob) AS fob, sum(freight) AS freight,
               sum(fob + freight) AS cif, sum(kg) AS kg,
               sum(tau * (fob + freight)) / nullif(sum(fob), 0) AS tau
        FROM final WHERE freight IS NOT NULL
        GROUP BY exporter, importer, year, substr(hs6, 1, 4)""",
    ),
    (
        "uv4",
        """SELECT exporter, importer, year, hs4, tau, fob / kg AS fob_kg, freight / kg AS freight_kg,
               cif / kg AS cif_kg
        FROM heading_tariff h
        WHERE EXISTS (SELECT 1 FROM basket b WHERE b.year = h.year AND b.hs4 = h.hs4)
          AND fob / kg > 0 AND cif / kg > 0""",
    ),
    (
        "lane_totals",
        """SELECT exporter, importer, hs4, year, sum(fob) AS fob FROM basket_rows
        GROUP BY exporter, importer, hs4, year HAVING sum(fob) > 0""",
    ),
    (
        "thresholds",
        """SELECT importer, hs4, year, max(fob) AS max_fob, 0.1e0 * max(fob) AS threshold
        FROM lane_totals GROUP BY importer, hs4, year""",
    ),
    (
        "cand6",
        """SELECT year, hs6, hs4, new_exporter, dropped_importer, dropped_exporter, new_importer,
               cif_bm - freight_cm - fob_ca AS cca_notau,
               cif_bm * (1 + tau_bm) / nullif(1 + tau_neni, 0) - freight_cm - fob_ca / nullif(1 + tau_neni, 0)
                   AS cca_tau
        FROM (
            SELECT bm.year, bm.hs6, bm.hs4, '{focal}' AS new_exporter, ca.importer AS dropped_importer,
                   bm.exporter AS dropped_exporter, bm.importer AS new_importer,
                   bm.cif_kg AS cif_bm, bm.tau AS tau_bm, cm.freight_kg AS freight_cm, ca.fob_kg AS fob_ca,
                   CASE WHEN '{focal}' IN (SELECT country FROM g_union)
                             AND cm.importer IN (SELECT country FROM g_union) THEN CAST(0 AS DOUBLE)
                        ELSE cm.tau END AS tau_neni
            FROM uv6 bm
            JOIN uv6 cm ON cm.exporter = '{focal}' AND cm.importer = bm.importer AND cm.year = bm.year
                       AND cm.hs6 = bm.hs6
            JOIN uv6 ca ON ca.exporter = '{focal}' AND ca.year = bm.year AND ca.hs6 = bm.hs6
                       AND ca.importer <> bm.importer
            WHERE bm.exporter <> '{focal}' AND bm.importer <> '{focal}')
        WHERE cif_bm - freight_cm - fob_ca IS NOT NULL
          AND cif_bm * (1 + tau_bm) / nullif(1 + tau_neni, 0) - freight_cm - fob_ca / nullif(1 + tau_neni, 0)
              IS NOT NULL""",
    ),
    (
        "cand4",
        """SELECT DISTINCT year, hs4, new_exporter, dropped_importer, dropped_exporter, new_importer,
               cif_bm - freight_cm - fob_ca AS cca_notau,
               cif_bm * (1 + tau_bm) / nullif(1 + tau_neni, 0) - freight_cm - fob_ca / nullif(1 + tau_neni, 0)
                   AS cca_tau
        FROM (
            SELECT bm.year, bm.hs4, '{focal}' AS new_exporter, ca.importer AS dropped_importer,
                   bm.exporter AS dropped_exporter, bm.importer AS new_importer,
                   bm.cif_kg AS cif_bm, bm.tau AS tau_bm, cm.freight_kg AS freight_cm, ca.fob_kg AS fob_ca,
                   cm.tau AS tau_neni
            FROM uv4 bm
            JOIN uv4 cm ON cm.exporter = '{focal}' AND cm.importer = bm.importer AND cm.year = bm.year
                       AND cm.hs4 = bm.hs4
            JOIN uv4 ca ON ca.exporter = '{focal}' AND ca.year = bm.year AND ca.hs4 = bm.hs4
                       AND ca.importer <> bm.importer
            WHERE bm.exporter <> '{focal}' AND bm.importer <> '{focal}')
        WHERE cif_bm - freight_cm - fob_ca IS NOT NULL
          AND cif_bm * (1 + tau_bm) / nullif(1 + tau_neni, 0) - freight_cm - fob_ca / nullif(1 + tau_neni, 0)
              IS NOT NULL""",
    ),
    (
        "judged6",
        """SELECT c.*, coalesce(lt.fob > th.threshold, false) AS above,
               coalesce(lt.fob > th.threshold, false)
                   OR c.dropped_exporter IN (SELECT country FROM g_bypass)
                   OR c.dropped_importer IN (SELECT country FROM g_bypass) AS material
        FROM cand6 c
        LEFT JOIN lane_totals lt ON lt.exporter = c.dropped_exporter AND lt.importer = c.new_importer
                                AND lt.hs4 = c.hs4 AND lt.year = c.year
        LEFT JOIN thresholds th ON th.importer = c.new_importer AND th.hs4 = c.hs4 AND th.year = c.year""",
    ),
    (
        "judged4",
        """SELECT c.*, coalesce(lt.fob > th.threshold, false) AS above,
               coalesce(lt.fob > th.threshold, false)
                   OR c.dropped_exporter IN (SELECT country FROM g_bypass)
                   OR c.dropped_importer IN (SELECT country FROM g_bypass) AS material
        FROM cand4 c
        LEFT JOIN lane_totals lt ON lt.exporter = c.dropped_exporter AND lt.importer = c.new_importer
                                AND lt.hs4 = c.hs4 AND lt.year = c.year
        LEFT JOIN thresholds th ON th.importer = c.new_importer AND th.hs4 = c.hs4 AND th.year = c.year""",
    ),
    (
        "scores4",
        """SELECT j.year, j.hs4 AS product_code, hl.hs4_desc AS product_label, hr.hs4_rank,
               CAST(NULL AS INTEGER) AS hs6_rank, j.new_exporter, j.dropped_importer, j.dropped_exporter,
               j.new_importer, j.cca_notau, j.cca_tau
        FROM judged4 j
        LEFT JOIN heading_labels hl ON hl.hs4 = j.hs4
        LEFT JOIN heading_rank hr ON hr.year = j.year AND hr.hs4 = j.hs4
        WHERE j.material""",
    ),
    (
        "scores6",
        """SELECT j.year, j.hs6 AS product_code, coalesce(pl.short_label, d.hs6_desc) AS product_label,
               CASE WHEN EXISTS (SELECT 1 FROM scores4 s WHERE s.year = j.year AND s.product_code = j.hs4)
                    THEN hr.hs4_rank END AS hs4_rank,
               pr.hs6_rank, j.new_exporter, j.dropped_importer, j.dropped_exporter, j.new_importer,
               j.cca_notau, j.cca_tau
        FROM judged6 j
        LEFT JOIN product_labels pl ON pl.product_code = j.hs6
        LEFT JOIN descriptions d ON d.year = j.year AND d.hs6 = j.hs6
        LEFT JOIN product_rank pr ON pr.year = j.year AND pr.hs6 = j.hs6
        LEFT JOIN heading_rank hr ON hr.year = j.year AND hr.hs4 = j.hs4
        WHERE j.material""",
    ),
    (
        "iso_case",
        "SELECT lower(name) AS lname, min(iso3) AS iso3 FROM country_codes GROUP BY lower(name)",
    ),
    (
        "scores",
        """SELECT s.year, s.product_code, s.product_level, substr(s.product_code, 1, 4) AS hs4_code,
               s.product_label, s.hs4_rank, s.hs6_rank, s.new_exporter, s.dropped_importer,
               s.dropped_exporter, s.new_importer, s.cca_notau, s.cca_tau,
               coalesce(ce.iso3, cc.iso3) AS Importer_ISO_country
        FROM (SELECT *, 'HS6' AS product_level FROM scores6
              UNION ALL SELECT *, 'HS4' AS product_level FROM scores4) s
        LEFT JOIN country_codes ce ON ce.name = s.new_importer
        LEFT JOIN iso_case cc ON cc.lname = lower(s.new_importer)""",
    ),
    (
        "classified",
        """SELECT f.batch_year, f.exporter, f.importer, f.period, f.hs6, f.hs6_desc, f.primary_value, f.kg,
               CASE WHEN NOT coalesce(TRY_CAST(f.period AS DOUBLE) = CAST(f.batch_year AS DOUBLE), false)
                        THEN 'bad_period'
                    WHEN f.exporter IS NULL OR f.importer IS NULL THEN 'null_country'
                    WHEN f.exporter IN (SELECT country FROM g_excluded)
                      OR f.importer IN (SELECT country FROM g_excluded) THEN 'excluded_country'
                    WHEN NOT coalesce(f.kg > 0, false) OR f.primary_value IS NULL THEN 'bad_measure'
                    WHEN NOT EXISTS (
                        SELECT 1 FROM rates r
                        WHERE r.freight IS NOT NULL AND r.exporter = coalesce(ae.name, f.exporter)
                          AND r.importer = coalesce(ai.name, f.importer) AND r.year = f.batch_year
                          AND r.hs4 = substr(f.hs6, 1, 4)) THEN 'no_freight'
                    ELSE 'kept' END AS reason
        FROM trade_flows f
        LEFT JOIN a_flows ae ON f.exporter = ae.alias
        LEFT JOIN a_flows ai ON f.importer = ai.alias""",
    ),
]

_STEP_SQL = dict(_STEPS)
_ORDER = [name for name, _ in _STEPS]


def _needed(body: str) -> list[str]:
    """Steps ``body`` refers to, with their own dependencies, in dependency order."""
    import re

    want: set[str] = set()
    stack = [body]
    while stack:
        text = stack.pop()
        for name in _ORDER:
            if name not in want and re.search(rf"\b{name}\b", text):
                want.add(name)
                stack.append(_STEP_SQL[name])
    return [n for n in _ORDER if n in want]


def _query(select: str, focal: str = FOCAL) -> str:
    steps = _needed(select)
    ctes = ",\n".join(f"{n} AS (\n{_STEP_SQL[n]}\n)" for n in steps)
    head = select.lstrip()
    if head[:5].upper() == "WITH ":
        # The query has common table expressions of its own: append them to the steps.
        sql = f"WITH {ctes},\n{head[5:]}" if steps else head
    else:
        sql = f"WITH {ctes}\n{select}" if steps else select
    return sql.replace("{focal}", focal)


def _caption(rank: str, level: str) -> str:
    return (
        f"CASE WHEN {rank} = 1 THEN 'Most exported {level} product' ELSE CAST({rank} AS VARCHAR) || "
        f"CASE WHEN {rank} % 100 BETWEEN 11 AND 13 THEN 'th' WHEN {rank} % 10 = 1 THEN 'st' "
        f"WHEN {rank} % 10 = 2 THEN 'nd' WHEN {rank} % 10 = 3 THEN 'rd' ELSE 'th' END "
        f"|| ' most exported {level} product' END"
    )


SCORE_SELECT = """SELECT year, product_code, product_level, hs4_code, product_label, hs4_rank, hs6_rank,
       new_exporter, dropped_importer, dropped_exporter, new_importer, cca_notau, cca_tau, Importer_ISO_country
FROM scores"""

HARMONIZED_SELECT = """SELECT exporter, importer, year, hs6, hs6_desc, primary_value, freight, tau, fob, kg,
       exp_prodvalue_toworld, exp_prodkg_toworld, imp_prodvalue_fromworld, imp_prodkg_fromworld,
       exp_totalvalue_toworld, exp_totalkg_toworld, imp_totalvalue_fromworld, imp_totalkg_fromworld,
       exp_totalvalue_toimp, exp_totalkg_toimp
FROM harmonized"""

QUARANTINE_SELECT = """SELECT batch_year, exporter, importer, period, hs6, hs6_desc, primary_value, kg, reason
FROM classified WHERE reason <> 'kept'"""

# ------------------------------------------------------------------ raw sources
LOAD_RAW_FLOWS_SQL = _query("SELECT exporter, importer, year, hs6, hs6_desc, primary_value, kg FROM raw_flows")
LOAD_TARIFF_LINES_SQL = _query("SELECT line_id, exporter, importer, year, hs, tau FROM lines")
LOAD_FREIGHT_RATES_SQL = _query("SELECT exporter, importer, year, hs4, freight FROM rates")
CLEAN_FLOWS_SQL = _query("SELECT exporter, importer, year, hs6, hs6_desc, primary_value, kg FROM clean")
ZERO_BLOC_TARIFFS_SQL = _query("SELECT line_id, exporter, importer, year, hs, tau FROM zeroed")
IMPUTE_BLOC_TARIFF_SQL = _query("SELECT line_id, exporter, importer, year, hs, tau FROM imputed")
REPAIR_TARIFFS_SQL = _query("SELECT exporter, importer, year, hs6, tau, line_id FROM repaired")
DEDUPE_TARIFF_LINES_SQL = _query(
    """SELECT exporter, importer, year, hs, count(*) AS lines, min(line_id) AS kept_line_id,
       arg_min_null(tau, line_id) AS kept_tau, count(DISTINCT tau + 0.0) AS distinct_taus,
       count(DISTINCT tau + 0.0) >= 2 OR (count(tau) > 0 AND count(tau) < count(*)) AS has_conflict
FROM lines_renamed GROUP BY exporter, importer, year, hs HAVING count(*) >= 2"""
)
VALUE_FLOWS_SQL = _query(
    "SELECT exporter, importer, year, hs6, hs6_desc, primary_value, freight, tau, fob, kg FROM valued"
)
FLOW_VALUATION_CHECK_SQL = _query(
    """SELECT exporter, importer, year, hs6, primary_value, fob, freight, fob_reporter FROM (
    SELECT *, importer IN (SELECT country FROM g_fob) AS fob_reporter FROM valued)
WHERE CASE WHEN fob_reporter THEN fob <> primary_value OR freight IS NULL
           ELSE abs(fob + freight - primary_value) > 1e-6 * greatest(1.0e0, abs(primary_value)) END"""
)
FREIGHT_COVERAGE_SQL = _query(
    """SELECT year, count(*) AS clean_rows, count(*) FILTER (WHERE rated) AS rated_rows,
       count(*) FILTER (WHERE rated) / count(*) AS share
FROM (SELECT c.year, EXISTS (SELECT 1 FROM rates r WHERE r.freight IS NOT NULL AND r.exporter = c.exporter
          AND r.importer = c.importer AND r.year = c.year AND r.hs4 = substr(c.hs6, 1, 4)) AS rated
      FROM clean c)
GROUP BY year"""
)
FREIGHT_RATE_CONFLICTS_SQL = _query(
    """SELECT q.exporter, q.importer, q.year, q.hs4, q.quotes, q.usable, q.distinct_rates,
       coalesce(f.flows, 0) AS flows,
       CASE WHEN q.usable >= 1 THEN coalesce(f.flows, 0) * (q.usable - 1) ELSE 0 END AS extra_rows
FROM (SELECT exporter, importer, year, hs4, count(*) AS quotes, count(freight) AS usable,
             count(DISTINCT freight) AS distinct_rates
      FROM rates GROUP BY exporter, importer, year, hs4 HAVING count(*) >= 2) q
LEFT JOIN (SELECT exporter, importer, year, substr(hs6, 1, 4) AS hs4, count(*) AS flows
           FROM clean GROUP BY exporter, importer, year, substr(hs6, 1, 4)) f
  ON f.exporter = q.exporter AND f.importer = q.importer AND f.year = q.year AND f.hs4 = q.hs4"""
)
COUNTRY_NAME_AUDIT_SQL = _query(
    """WITH names AS (
    SELECT 'flows' AS source, n AS raw_name FROM (SELECT exporter AS n FROM trade_flows UNION ALL
        SELECT importer FROM trade_flows)
    UNION ALL SELECT 'tariffs', n FROM (SELECT exporter AS n FROM tariff_lines UNION ALL
        SELECT importer FROM tariff_lines)
    UNION ALL SELECT 'freight', n FROM (SELECT exporter AS n FROM freight_rates UNION ALL
        SELECT importer FROM freight_rates)
), counted AS (
    SELECT source, raw_name, count(*) AS rows FROM names WHERE raw_name IS NOT NULL GROUP BY source, raw_name
), named AS (
    SELECT c.source, c.raw_name, coalesce(a.name, c.raw_name) AS harmonized, c.rows
    FROM counted c LEFT JOIN (SELECT DISTINCT source, alias, name FROM country_aliases) a
        ON a.source = c.source AND a.alias = c.raw_name
)
SELECT source, raw_name, harmonized, rows,
       raw_name IN (SELECT country FROM g_excluded) AS excluded,
       harmonized IN (SELECT harmonized FROM named WHERE source = 'flows') AS in_flows,
       harmonized IN (SELECT harmonized FROM named WHERE source = 'tariffs') AS in_tariffs,
       harmonized IN (SELECT harmonized FROM named WHERE source = 'freight') AS in_freight
FROM named"""
)
QUARANTINE_BAD_FLOWS_SQL = _query(QUARANTINE_SELECT)
STREAM_QUARANTINE_FLOWS_SQL = QUARANTINE_BAD_FLOWS_SQL
HARMONIZATION_AUDIT_SQL = _query(
    """SELECT y.batch_year, r.reason, count(c.reason) AS rows
FROM (SELECT DISTINCT batch_year FROM trade_flows) y
CROSS JOIN (VALUES ('bad_period'), ('null_country'), ('excluded_country'), ('bad_measure'), ('no_freight'),
                   ('kept')) r(reason)
LEFT JOIN classified c ON c.batch_year = y.batch_year AND c.reason = r.reason
GROUP BY y.batch_year, r.reason"""
)

# ------------------------------------------------------------- harmonized flows
HARMONIZE_FLOWS_SQL = _query(HARMONIZED_SELECT)
STREAM_HARMONIZE_BATCHES_SQL = HARMONIZE_FLOWS_SQL
HARMONIZE_NEW_BATCH_SQL = _query(HARMONIZED_SELECT + " WHERE year = 2022")
EXPORTER_PRODUCT_TOTALS_SQL = _query(
    "SELECT exporter, year, hs6, sum(fob) AS fob_total, sum(kg) AS kg_total FROM harmonized GROUP BY ALL"
)
IMPORTER_PRODUCT_TOTALS_SQL = _query(
    "SELECT importer, year, hs6, sum(fob) AS fob_total, sum(kg) AS kg_total FROM harmonized GROUP BY ALL"
)
EXPORTER_YEAR_TOTALS_SQL = _query(
    "SELECT exporter, year, sum(fob) AS fob_total, sum(kg) AS kg_total FROM harmonized GROUP BY ALL"
)
IMPORTER_YEAR_TOTALS_SQL = _query(
    "SELECT importer, year, sum(fob) AS fob_total, sum(kg) AS kg_total FROM harmonized GROUP BY ALL"
)
LANE_YEAR_TOTALS_SQL = _query(
    """SELECT exporter, importer, year, sum(fob) AS fob_total, sum(kg) AS kg_total,
       count(DISTINCT hs6) AS products FROM harmonized GROUP BY ALL"""
)
SUPPLIER_MARKET_SHARES_SQL = _query(
    """SELECT s.importer, s.year, s.hs6, s.exporter, s.fob, s.fob / nullif(m.total, 0) AS share
FROM (SELECT importer, year, hs6, exporter, sum(fob) AS fob FROM harmonized GROUP BY ALL) s
JOIN (SELECT importer, year, hs6, sum(fob) AS total FROM harmonized GROUP BY ALL) m
  ON m.importer = s.importer AND m.year = s.year AND m.hs6 = s.hs6"""
)
SUPPLIER_CONCENTRATION_SQL = _query(
    """WITH sales AS (
    SELECT importer, year, hs6, exporter, sum(fob) AS fob FROM harmonized GROUP BY ALL HAVING sum(fob) > 0
), shares AS (
    SELECT *, fob / sum(fob) OVER (PARTITION BY importer, year, hs6) AS share,
           row_number() OVER (PARTITION BY importer, year, hs6 ORDER BY fob DESC, exporter) AS rk
    FROM sales
)
SELECT importer, year, hs6, count(*) AS suppliers, sum(share * share) AS hhi,
       max(exporter) FILTER (WHERE rk = 1) AS top_exporter, max(share) FILTER (WHERE rk = 1) AS top_share
FROM shares GROUP BY importer, year, hs6"""
)
FINAL_TARIFF_PANEL_SQL = _query(
    """SELECT exporter, importer, hs6, year, min(tau_fraction) AS tau,
       CASE WHEN bool_or(tau IS NOT NULL) THEN 'observed' ELSE min(origin) END AS origin
FROM filled GROUP BY exporter, importer, hs6, year"""
)
TARIFF_FILL_AUDIT_SQL = _query(
    "SELECT year, origin, count(*) AS rows, avg(tau_fraction) AS mean_tau FROM filled GROUP BY year, origin"
)

# ------------------------------------------------------------------ final flows
FILL_TARIFF_GAPS_SQL = _query(
    """SELECT exporter, importer, year, hs6, hs6_desc, freight, tau, fob, kg,
       exp_prodvalue_toworld, exp_prodkg_toworld, imp_prodvalue_fromworld, imp_prodkg_fromworld,
       exp_totalvalue_toworld, exp_totalkg_toworld, imp_totalvalue_fromworld, imp_totalkg_fromworld,
       exp_totalvalue_toimp, exp_totalkg_toimp
FROM final"""
)
FOCAL_PRODUCT_TOTALS_SQL = _query("SELECT year, hs6, fob FROM focal_products")
FOCAL_HEADING_TOTALS_SQL = _query("SELECT year, hs4, fob FROM focal_headings")
PRODUCT_RANKS_SQL = _query(f"SELECT year, hs6, fob, hs6_rank, {_caption('hs6_rank', 'HS6')} AS caption FROM product_rank")
HEADING_RANKS_SQL = _query(f"SELECT year, hs4, fob, hs4_rank, {_caption('hs4_rank', 'HS4')} AS caption FROM heading_rank")
EXPORT_BASKET_SQL = _query("SELECT year, hs4, fob, basket_rank FROM basket")
BASKET_CHANGES_SQL = _query(
    """SELECT y.year, coalesce(a.hs4, b.hs4) AS hs4,
       CASE WHEN b.hs4 IS NULL THEN 'entered' ELSE 'left' END AS change,
       b.basket_rank AS rank_before, a.basket_rank AS rank_after
FROM range(2017, 2023) y(year)
JOIN (basket a FULL OUTER JOIN basket b ON a.hs4 = b.hs4 AND a.year = b.year + 1)
  ON coalesce(a.year, b.year + 1) = y.year
WHERE a.hs4 IS NULL OR b.hs4 IS NULL"""
)
FOCAL_EXPORT_GROWTH_SQL = _query(
    """SELECT c.year, c.hs4, c.fob, p.fob AS fob_prev,
       CASE WHEN p.fob > 0 THEN c.fob / p.fob - 1 END AS growth
FROM focal_headings c LEFT JOIN focal_headings p ON p.hs4 = c.hs4 AND p.year = c.year - 1"""
)
BASKET_FLOWS_SQL = _query(
    "SELECT exporter, importer, year, hs6, hs6_desc, freight, tau, fob, kg, hs4, cif FROM basket_rows"
)
PRODUCT_DESCRIPTIONS_SQL = _query("SELECT year, hs6, hs6_desc FROM descriptions")
HS6_UNIT_VALUES_SQL = _query(
    "SELECT exporter, importer, year, hs6, hs4, tau, fob_kg, freight_kg, cif_kg FROM uv6"
)
HEADING_EFFECTIVE_TARIFF_SQL = _query(
    "SELECT exporter, importer, year, hs4, fob, freight, cif, kg, tau FROM heading_tariff"
)
HEADING_UNIT_VALUES_SQL = _query("SELECT exporter, importer, year, hs4, tau, fob_kg, freight_kg, cif_kg FROM uv4")
LANE_HEADING_TOTALS_SQL = _query("SELECT exporter, importer, hs4, year, fob FROM lane_totals")
MARKET_THRESHOLDS_SQL = _query("SELECT importer, hs4, year, max_fob, threshold FROM thresholds")
UNIT_VALUE_SPREAD_SQL = _query(
    """SELECT year, hs6, count(*) AS lanes, min(cif_kg) AS min_cif_kg, max(cif_kg) AS max_cif_kg,
       avg(cif_kg) AS mean_cif_kg, max(cif_kg) / min(cif_kg) AS ratio
FROM uv6 GROUP BY year, hs6"""
)
MARKET_ISO_CODES_SQL = _query(
    """SELECT n.name, coalesce(ce.iso3, cc.iso3) AS iso3,
       CASE WHEN ce.iso3 IS NOT NULL THEN 'exact' WHEN cc.iso3 IS NOT NULL THEN 'case' ELSE 'none' END
           AS matched
FROM (SELECT exporter AS name FROM final UNION SELECT importer FROM final) n
LEFT JOIN country_codes ce ON ce.name = n.name
LEFT JOIN iso_case cc ON cc.lname = lower(n.name)"""
)
DIVERSION_CANDIDATES_HS6_SQL = _query(
    """SELECT year, hs6, new_exporter, dropped_importer, dropped_exporter, new_importer, cca_notau, cca_tau
FROM cand6"""
)
DIVERSION_SCORES_HS6_SQL = _query(
    """SELECT year, product_code, product_label, hs4_rank, hs6_rank, new_exporter, dropped_importer,
       dropped_exporter, new_importer, cca_notau, cca_tau FROM scores6"""
)
DIVERSION_SCORES_HS4_SQL = _query(
    """SELECT year, product_code, product_label, hs4_rank, hs6_rank, new_exporter, dropped_importer,
       dropped_exporter, new_importer, cca_notau, cca_tau FROM scores4"""
)
SCORE_MATERIAL_SHARE_SQL = _query(
    """SELECT year, product_level, count(*) AS candidates, count(*) FILTER (WHERE material) AS kept,
       count(*) FILTER (WHERE material AND NOT above) AS kept_by_bypass,
       count(*) FILTER (WHERE NOT material) AS dropped
FROM (SELECT year, 'HS6' AS product_level, material, above FROM judged6
      UNION ALL SELECT year, 'HS4', material, above FROM judged4)
GROUP BY year, product_level"""
)

# ----------------------------------------------------------------------- scores
SCORE_EXPORT_DIVERSIONS_SQL = _query(SCORE_SELECT)
RESUME_AFTER_STOP_SQL = SCORE_EXPORT_DIVERSIONS_SQL
RESCORE_YEARS_SQL = _query(SCORE_SELECT + " WHERE year IN (2021, 2022)")
SCORES_FOR_COUNTRY_SQL = _query(SCORE_SELECT, focal="Germany")
SCORE_PRODUCT_METADATA_SQL = _query(
    """SELECT year, product_code, product_level, min(hs4_code) AS hs4_code, min(product_label) AS product_label,
       min(hs4_rank) AS hs4_rank, min(hs6_rank) AS hs6_rank
FROM scores GROUP BY year, product_code, product_level"""
)


def _through(sql: str, year: int) -> str:
    """``sql`` over the deliveries up to ``year``."""
    for table, column in (("trade_flows", "batch_year"), ("tariff_lines", "batch_year"), ("freight_rates", "year")):
        sql = re.sub(rf"FROM {table}\b", f"FROM (SELECT * FROM {table} WHERE {column} <= {year})", sql)
    return sql


_ROUTE = "year, product_level, product_code, dropped_importer, dropped_exporter, new_importer"
PUBLISH_DELIVERY_SQL = f"""
    WITH old AS (SELECT {_ROUTE}, max(cca_tau) AS gain FROM ({_through(SCORE_EXPORT_DIVERSIONS_SQL, 2021)}) GROUP BY ALL),
    new AS (SELECT {_ROUTE}, max(cca_tau) AS gain FROM ({_through(SCORE_EXPORT_DIVERSIONS_SQL, 2022)}) GROUP BY ALL)
    SELECT {_ROUTE}, CASE WHEN old.gain IS NULL THEN 'new' WHEN new.gain IS NULL THEN 'withdrawn' ELSE 'restated' END AS change,
           old.gain AS old_cca_tau, new.gain AS cca_tau
    FROM old FULL JOIN new USING ({_ROUTE})
    WHERE old.gain IS NULL OR new.gain IS NULL OR abs(old.gain - new.gain) > 0.000001"""
SCORE_LEVEL_COUNTS_SQL = _query(
    """SELECT year, product_level, CAST(length(product_code) AS INTEGER) AS code_length, count(*) AS rows
FROM scores GROUP BY ALL"""
)
BEST_MARKET_PER_PRODUCT_SQL = _query(
    """SELECT year, product_level, product_code, new_importer, dropped_importer, dropped_exporter, cca_tau,
       cca_notau, candidates FROM (
    SELECT *, row_number() OVER (PARTITION BY year, product_level, product_code
                                 ORDER BY cca_tau DESC, new_importer, dropped_importer, dropped_exporter) AS rk,
           count(*) OVER (PARTITION BY year, product_level, product_code) AS candidates
    FROM scores) WHERE rk = 1"""
)
TOP_DIVERSIONS_PER_YEAR_SQL = _query(
    """SELECT year, position, product_level, product_code, product_label, dropped_importer, dropped_exporter,
       new_importer, cca_notau, cca_tau FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY cca_tau DESC, product_level, product_code,
                                      dropped_importer, dropped_exporter, new_importer) AS INTEGER) AS position
    FROM scores) WHERE position <= 100"""
)
TARIFF_EFFECT_BY_MARKET_SQL = _query(
    """SELECT year, product_level, new_importer, count(*) AS rows, avg(cca_notau) AS mean_notau,
       avg(cca_tau) AS mean_tau, avg(cca_tau - cca_notau) AS mean_effect,
       count(*) FILTER (WHERE cca_notau > 0 AND cca_tau <= 0) AS turned_negative
FROM scores GROUP BY year, product_level, new_importer"""
)
MARKET_OPPORTUNITY_SUMMARY_SQL = _query(
    """SELECT year, product_level, new_importer, Importer_ISO_country, count(*) AS rows,
       count(*) FILTER (WHERE cca_tau > 0) AS profitable,
       count(DISTINCT product_code) FILTER (WHERE cca_tau > 0) AS products, max(cca_tau) AS best_tau
FROM scores GROUP BY year, product_level, new_importer, Importer_ISO_country"""
)
DISPLACED_SUPPLIER_SUMMARY_SQL = _query(
    """SELECT year, product_level, dropped_exporter, count(*) AS rows, count(DISTINCT new_importer) AS markets,
       count(DISTINCT product_code) AS products, avg(cca_tau) AS mean_tau,
       count(*) FILTER (WHERE cca_tau > 0) AS profitable
FROM scores GROUP BY year, product_level, dropped_exporter"""
)
CUSTOMER_EXPOSURE_SQL = _query(
    """SELECT year, product_level, dropped_importer, count(DISTINCT product_code) AS products,
       count(DISTINCT product_code) FILTER (WHERE cca_tau > 0) AS products_with_gain,
       max(cca_tau) AS best_tau,
       count(DISTINCT product_code) FILTER (WHERE cca_tau > 0) / count(DISTINCT product_code) AS share
FROM scores GROUP BY year, product_level, dropped_importer"""
)
LEVEL_SCORE_COMPARISON_SQL = _query(
    """SELECT s.year, s.product_code, s.hs4_code, s.dropped_importer, s.dropped_exporter, s.new_importer,
       s.cca_tau, h.cca_tau AS hs4_cca_tau, s.cca_tau - h.cca_tau AS diff
FROM scores s
LEFT JOIN scores h ON h.product_level = 'HS4' AND h.year = s.year AND h.product_code = s.hs4_code
     AND h.dropped_importer = s.dropped_importer AND h.dropped_exporter = s.dropped_exporter
     AND h.new_importer = s.new_importer
WHERE s.product_level = 'HS6'"""
)

SCORES_BY_PARTNER_BLOC_SQL = _query(
    """SELECT year, product_level,
       CASE WHEN new_importer IN (SELECT country FROM g_union) THEN 'customs_union'
            WHEN new_importer IN (SELECT country FROM g_former) THEN 'former_member' ELSE 'other' END AS bloc,
       count(*) AS rows, count(DISTINCT new_importer) AS markets, count(*) FILTER (WHERE cca_tau > 0) AS profitable,
       avg(cca_tau) AS mean_tau, max(cca_tau) AS best_tau, avg(cca_tau - cca_notau) AS mean_effect
FROM scores GROUP BY ALL"""
)
LASTING_DIVERSIONS_SQL = _query(
    """WITH paying AS (
        SELECT product_level, product_code, dropped_importer, new_importer, year, max(cca_tau) AS gain
        FROM scores WHERE cca_tau > 0 GROUP BY ALL
    )
    SELECT f.product_level, f.product_code, f.dropped_importer, f.new_importer, f.year AS first_year, l.year AS last_year,
           CAST(l.year - f.year + 1 AS INTEGER) AS years, min(g.gain) AS lowest_gain
    FROM paying f
    JOIN paying l USING (product_level, product_code, dropped_importer, new_importer)
    JOIN paying g USING (product_level, product_code, dropped_importer, new_importer)
    WHERE g.year BETWEEN f.year AND l.year
      AND NOT EXISTS (SELECT 1 FROM paying p WHERE p.year = f.year - 1 AND (p.product_level, p.product_code, p.dropped_importer,
                      p.new_importer) = (f.product_level, f.product_code, f.dropped_importer, f.new_importer))
      AND NOT EXISTS (SELECT 1 FROM paying p WHERE p.year = l.year + 1 AND (p.product_level, p.product_code, p.dropped_importer,
                      p.new_importer) = (f.product_level, f.product_code, f.dropped_importer, f.new_importer))
    GROUP BY ALL HAVING count(*) = l.year - f.year + 1"""
)
MERGE_LATE_REVISIONS_SQL = _query(
    """WITH reports AS (
        SELECT coalesce(ae.name, f.exporter) AS exporter, coalesce(ai.name, f.importer) AS importer,
               CAST(CAST(f.period AS DOUBLE) AS INTEGER) AS year, f.hs6, f.hs6_desc, f.primary_value, f.kg, f.batch_year
        FROM trade_flows f
        LEFT JOIN a_flows ae ON f.exporter = ae.alias
        LEFT JOIN a_flows ai ON f.importer = ai.alias
        WHERE regexp_full_match(f.period, '[0-9]{4}([.]0*)?') AND TRY_CAST(f.period AS DOUBLE) BETWEEN 2016 AND 2022
          AND TRY_CAST(f.period AS DOUBLE) <= f.batch_year
          AND f.exporter IS NOT NULL AND f.importer IS NOT NULL
          AND f.exporter NOT IN (SELECT country FROM g_excluded) AND f.importer NOT IN (SELECT country FROM g_excluded)
          AND f.kg > 0 AND f.primary_value IS NOT NULL
    )
    SELECT r.*, EXISTS (SELECT 1 FROM reports e WHERE (e.exporter, e.importer, e.year, e.hs6) = (r.exporter, r.importer, r.year, r.hs6)
                        AND e.batch_year < r.batch_year) AS revised
    FROM reports r
    WHERE NOT EXISTS (SELECT 1 FROM reports e WHERE (e.exporter, e.importer, e.year, e.hs6) = (r.exporter, r.importer, r.year, r.hs6)
                      AND e.batch_year > r.batch_year)"""
)
UNTAPPED_MARKETS_SQL = _query(
    """WITH quoted AS (
        SELECT importer, year, hs4, avg(freight) / 100 AS r FROM rates
        WHERE exporter = '{focal}' AND freight < 100 GROUP BY ALL
    ),
    pairs AS (
        SELECT bm.year, bm.hs6, bm.hs4, ca.importer AS dropped_importer, bm.exporter AS dropped_exporter,
               bm.importer AS new_importer, bm.cif_kg AS cif_bm, bm.tau AS tau_bm, ca.fob_kg AS fob_ca,
               ca.fob_kg * q.r / (1 - q.r) AS freight_cm,
               (SELECT max(tau) FROM repaired t WHERE t.exporter = '{focal}' AND t.importer = bm.importer AND t.year = bm.year
                AND t.hs6 = bm.hs6) AS own_tau,
               (SELECT avg(tau) FROM repaired t WHERE t.importer = bm.importer AND t.year = bm.year AND t.hs6 = bm.hs6) AS mean_tau
        FROM uv6 bm
        JOIN uv6 ca ON ca.exporter = '{focal}' AND ca.year = bm.year AND ca.hs6 = bm.hs6 AND ca.importer <> bm.importer
        JOIN quoted q ON q.importer = bm.importer AND q.year = bm.year AND q.hs4 = bm.hs4
        WHERE bm.exporter <> '{focal}' AND bm.importer <> '{focal}'
          AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.exporter = '{focal}' AND c.importer = bm.importer
                          AND c.year = bm.year AND c.hs6 = bm.hs6)
    ),
    taxed AS (SELECT *, coalesce(own_tau, mean_tau, 0) / 100 AS tau_cm FROM pairs)
    SELECT c.year, c.hs6, c.dropped_importer, c.dropped_exporter, c.new_importer, cif_bm - freight_cm - fob_ca AS cca_notau,
           cif_bm * (1 + tau_bm) / (1 + tau_cm) - freight_cm - fob_ca / (1 + tau_cm) AS cca_tau,
           CASE WHEN own_tau IS NOT NULL THEN 'own' WHEN mean_tau IS NOT NULL THEN 'market' ELSE 'none' END AS tariff_source
    FROM taxed c
    LEFT JOIN lane_totals lt ON lt.exporter = c.dropped_exporter AND lt.importer = c.new_importer
                            AND lt.hs4 = c.hs4 AND lt.year = c.year
    LEFT JOIN thresholds th ON th.importer = c.new_importer AND th.hs4 = c.hs4 AND th.year = c.year
    WHERE coalesce(lt.fob > th.threshold, false) OR c.dropped_exporter IN (SELECT country FROM g_bypass)
       OR c.dropped_importer IN (SELECT country FROM g_bypass)"""
)

COUNTRY_NAME_MATCHES_SQL = f"""WITH audit AS ({COUNTRY_NAME_AUDIT_SQL}),
    outside AS (SELECT DISTINCT country AS name FROM country_groups WHERE group_name = 'excluded'),
    known AS (
        SELECT name FROM country_aliases UNION SELECT country FROM country_groups WHERE group_name <> 'excluded'
        UNION SELECT name FROM country_codes WHERE name NOT IN (SELECT alias FROM country_aliases) AND name NOT IN (FROM outside)
    ),
    plain AS (
        SELECT source, raw_name, rows, trim(regexp_replace(lower(strip_accents(raw_name)), '\\s+', ' ', 'g')) AS f FROM audit
        WHERE NOT excluded AND raw_name NOT IN (FROM known)
          AND NOT EXISTS (SELECT 1 FROM country_aliases a WHERE a.source = audit.source AND a.alias = audit.raw_name)
    ),
    spelt AS (
        SELECT DISTINCT trim(regexp_replace(lower(strip_accents(s)), '\\s+', ' ', 'g')) AS f, name
        FROM (SELECT name AS s, name FROM known UNION SELECT alias, name FROM country_aliases)
    ),
    found AS (
        SELECT p.source, p.raw_name, 1 AS step, s.name FROM plain p JOIN spelt s ON p.f = s.f
        UNION SELECT p.source, p.raw_name, 2, o.name FROM plain p
            JOIN outside o ON p.f = trim(regexp_replace(lower(strip_accents(o.name)), '\\s+', ' ', 'g'))
        UNION SELECT p.source, p.raw_name, 3, s.name FROM plain p JOIN spelt s ON length(p.f) >= 5 AND levenshtein(p.f, s.f) = 1
    ),
    first_step AS (
        SELECT source, raw_name, step, min(name) AS name, count(*) AS names FROM found f
        WHERE step = (SELECT min(step) FROM found e WHERE e.source = f.source AND e.raw_name = f.raw_name) GROUP BY ALL
    )
    SELECT p.source, p.raw_name, CASE WHEN names = 1 THEN ['same', 'excluded', 'misspelt'][step] ELSE 'none' END AS kind,
           CASE WHEN names = 1 THEN name END AS match, p.rows
    FROM plain p LEFT JOIN first_step USING (source, raw_name)"""
# The stored rows that get no value, mended and valued; hs6_desc carries what was stored.
RECOVER_LOST_FLOWS_SQL = f"""WITH matches AS MATERIALIZED ({COUNTRY_NAME_MATCHES_SQL}),
    fixes AS (SELECT source, raw_name, match FROM matches WHERE kind IN ('same', 'misspelt')),
    valued_keys AS MATERIALIZED ({_query("SELECT DISTINCT exporter, importer, year, substr(hs6, 1, 4) AS hs4 FROM valued")}),
    lost AS MATERIALIZED (
        SELECT f.* FROM main.trade_flows f
        LEFT JOIN (SELECT DISTINCT alias, name FROM country_aliases WHERE source = 'flows') ae ON ae.alias = f.exporter
        LEFT JOIN (SELECT DISTINCT alias, name FROM country_aliases WHERE source = 'flows') ai ON ai.alias = f.importer
        LEFT JOIN valued_keys k ON k.exporter = coalesce(ae.name, f.exporter) AND k.importer = coalesce(ai.name, f.importer)
                               AND k.year = f.batch_year AND k.hs4 = substr(f.hs6, 1, 4)
        WHERE k.hs4 IS NULL
    ),
    trade_flows AS (
        SELECT f.* REPLACE (coalesce(e.match, f.exporter) AS exporter, coalesce(i.match, f.importer) AS importer,
                            CASE WHEN regexp_full_match(hs6, '[0-9]{{5}}') THEN '0' || hs6 ELSE hs6 END AS hs6,
                            concat_ws('|', f.exporter, f.importer, f.hs6) AS hs6_desc)
        FROM lost f
        LEFT JOIN fixes e ON e.source = 'flows' AND e.raw_name = f.exporter
        LEFT JOIN fixes i ON i.source = 'flows' AND i.raw_name = f.importer
        WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.source = 'flows' AND m.kind = 'excluded' AND m.raw_name IN (f.exporter, f.importer))
    ),
    tariff_lines AS (
        SELECT l.* REPLACE (coalesce(e.match, l.exporter) AS exporter, coalesce(i.match, l.importer) AS importer)
        FROM main.tariff_lines l
        LEFT JOIN fixes e ON e.source = 'tariffs' AND e.raw_name = l.exporter
        LEFT JOIN fixes i ON i.source = 'tariffs' AND i.raw_name = l.importer
    ),
    freight_rates AS (
        SELECT r.* REPLACE (coalesce(e.match, r.exporter) AS exporter, coalesce(i.match, r.importer) AS importer)
        FROM main.freight_rates r
        LEFT JOIN fixes e ON e.source = 'freight' AND e.raw_name = r.exporter
        LEFT JOIN fixes i ON i.source = 'freight' AND i.raw_name = r.importer
    )
    SELECT split_part(hs6_desc, '|', 1) AS raw_exporter, split_part(hs6_desc, '|', 2) AS raw_importer, split_part(hs6_desc, '|', 3) AS raw_hs6,
           exporter, importer, year, hs6, primary_value, freight, tau, fob, kg
    FROM ({_query("SELECT * FROM valued")})"""
REROUTED_TRADE_SQL = _query(
    """WITH lanes AS MATERIALIZED (SELECT exporter AS e, importer AS i, year AS y, hs6 AS p, sum(kg) AS kg FROM clean GROUP BY ALL),
    moves AS MATERIALIZED (
        SELECT coalesce(n.e, b.e) AS e, coalesce(n.i, b.i) AS i, coalesce(n.y, b.y + 1) AS y, coalesce(n.p, b.p) AS p,
               coalesce(n.kg, 0) - coalesce(b.kg, 0) AS change
        FROM lanes n FULL JOIN lanes b ON n.e = b.e AND n.i = b.i AND n.p = b.p AND n.y = b.y + 1
    ),
    rates_paid AS MATERIALIZED (SELECT exporter AS e, importer AS i, year AS y, hs6 AS p, tau FROM repaired)
    SELECT t.y AS year, t.p AS hs6, t.e AS origin, v.i AS via, t.i AS market, b.tau AS tariff_before, t.tau AS tariff,
           -d.change AS lost_kg, least(-d.change, v.change, w.change) AS rerouted_kg
    FROM rates_paid t
    JOIN rates_paid b ON (b.e, b.i, b.p, b.y) = (t.e, t.i, t.p, t.y - 1) AND t.tau > b.tau
    JOIN moves d ON (d.e, d.i, d.p, d.y) = (t.e, t.i, t.p, t.y) AND d.change < 0
    JOIN moves v ON (v.e, v.p, v.y) = (t.e, t.p, t.y) AND v.change > 0
    JOIN moves w ON (w.e, w.i, w.p, w.y) = (v.i, t.i, t.p, t.y) AND w.change > 0
    JOIN rates_paid u ON (u.e, u.i, u.p, u.y) = (v.i, t.i, t.p, t.y) AND u.tau < t.tau
    WHERE t.e <> t.i AND t.e <> v.i AND v.i <> t.i"""
)
UNIT_VALUE_OUTLIERS_SQL = _query(
    """WITH priced AS (SELECT *, ln(cif_kg) - median(ln(cif_kg)) OVER w AS off, median(ln(cif_kg)) OVER w AS m
        FROM uv6 WINDOW w AS (PARTITION BY year, hs6)),
    spread AS (SELECT year, hs6, median(abs(off)) AS d FROM priced GROUP BY ALL),
    gains AS MATERIALIZED (SELECT year, product_code AS hs6, new_exporter AS c, dropped_importer AS a, dropped_exporter AS b, new_importer AS m
        FROM scores6 WHERE cca_tau > 0),
    used AS (
        SELECT year, hs6, e, i, count(*) AS n FROM (
            SELECT year, hs6, b AS e, m AS i FROM gains UNION ALL SELECT year, hs6, c, a FROM gains UNION ALL SELECT year, hs6, c, m FROM gains)
        GROUP BY ALL
    )
    SELECT p.year, p.hs6, p.exporter, p.importer, p.cif_kg, exp(p.m) AS median_cif_kg, p.cif_kg / exp(p.m) AS times,
           coalesce(u.n, 0) AS diversions
    FROM priced p JOIN spread s ON s.year = p.year AND s.hs6 = p.hs6
    LEFT JOIN used u ON (u.year, u.hs6, u.e, u.i) = (p.year, p.hs6, p.exporter, p.importer)
    WHERE s.d > 0 AND abs(p.off) > 5 * s.d"""
)
NEXT_EXPORT_PRODUCTS_SQL = _query(
    """WITH sums AS MATERIALIZED (SELECT year, exporter, hs6, sum(fob) AS fob FROM harmonized GROUP BY ALL HAVING sum(fob) > 0),
    strong AS MATERIALIZED (
        SELECT year, exporter, hs6 FROM sums
        QUALIFY fob / sum(fob) OVER (PARTITION BY year, exporter)
             >= sum(fob) OVER (PARTITION BY year, hs6) / sum(fob) OVER (PARTITION BY year)
    ),
    k AS (SELECT year, hs6, count(*) AS k FROM strong GROUP BY ALL),
    near AS (
        SELECT a.year, a.hs6 AS p, b.hs6 AS q, count(*) / greatest(any_value(ka.k), any_value(kb.k)) AS proximity
        FROM strong a JOIN strong b ON a.year = b.year AND a.exporter = b.exporter AND a.hs6 <> b.hs6
        JOIN k ka ON ka.year = a.year AND ka.hs6 = a.hs6 JOIN k kb ON kb.year = b.year AND kb.hs6 = b.hs6
        GROUP BY ALL
    ),
    own AS (SELECT year, hs6 FROM strong WHERE exporter = '{focal}'),
    close AS (
        SELECT n.year, n.p, coalesce(sum(proximity) FILTER (o.hs6 IS NOT NULL), 0) / sum(proximity) AS closeness
        FROM near n LEFT JOIN own o ON o.year = n.year AND o.hs6 = n.q GROUP BY ALL
    )
    SELECT k.year, k.hs6, c.closeness, sum(s.fob) AS world_fob, coalesce(sum(s.fob) FILTER (s.exporter = '{focal}'), 0) AS focal_fob
    FROM k JOIN sums s ON s.year = k.year AND s.hs6 = k.hs6 LEFT JOIN close c ON c.year = k.year AND c.p = k.hs6
    WHERE (k.year, k.hs6) NOT IN (SELECT (year, hs6) FROM own)
    GROUP BY ALL"""
)
SCORE_BACKTEST_SQL = _query(
    """WITH routes AS (
        SELECT year, product_code AS h, new_importer AS i, ntile(5) OVER (PARTITION BY year ORDER BY max(cca_tau), product_code, new_importer) AS fifth
        FROM scores4 WHERE year BETWEEN 2016 AND 2021 GROUP BY year, product_code, new_importer
    ),
    sales AS (
        SELECT year, substr(hs6, 1, 4) AS h, importer AS i, coalesce(sum(fob) FILTER (exporter = '{focal}'), 0) AS fob, sum(fob) AS market
        FROM final GROUP BY ALL
    )
    SELECT r.year, CAST(fifth AS INTEGER) AS fifth, count(*) AS routes, count(*) FILTER (coalesce(n.fob, 0) > coalesce(s.fob, 0)) AS grown,
           coalesce(sum(s.fob), 0) AS fob, coalesce(sum(n.fob), 0) AS next_fob,
           coalesce(sum(s.market), 0) AS market_fob, coalesce(sum(n.market), 0) AS next_market_fob
    FROM routes r LEFT JOIN sales s ON (s.year, s.h, s.i) = (r.year, r.h, r.i)
    LEFT JOIN sales n ON (n.year, n.h, n.i) = (r.year + 1, r.h, r.i)
    GROUP BY ALL"""
)

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "country_name_matches": COUNTRY_NAME_MATCHES_SQL,
    "recover_lost_flows": RECOVER_LOST_FLOWS_SQL,
    "rerouted_trade": REROUTED_TRADE_SQL,
    "unit_value_outliers": UNIT_VALUE_OUTLIERS_SQL,
    "next_export_products": NEXT_EXPORT_PRODUCTS_SQL,
    "score_backtest": SCORE_BACKTEST_SQL,
    "merge_late_revisions": MERGE_LATE_REVISIONS_SQL,
    "untapped_markets": UNTAPPED_MARKETS_SQL,
    "load_raw_flows": LOAD_RAW_FLOWS_SQL,
    "load_tariff_lines": LOAD_TARIFF_LINES_SQL,
    "load_freight_rates": LOAD_FREIGHT_RATES_SQL,
    "clean_flows": CLEAN_FLOWS_SQL,
    "zero_bloc_tariffs": ZERO_BLOC_TARIFFS_SQL,
    "impute_bloc_tariff": IMPUTE_BLOC_TARIFF_SQL,
    "repair_tariffs": REPAIR_TARIFFS_SQL,
    "dedupe_tariff_lines": DEDUPE_TARIFF_LINES_SQL,
    "value_flows": VALUE_FLOWS_SQL,
    "flow_valuation_check": FLOW_VALUATION_CHECK_SQL,
    "freight_coverage": FREIGHT_COVERAGE_SQL,
    "country_name_audit": COUNTRY_NAME_AUDIT_SQL,
    "freight_rate_conflicts": FREIGHT_RATE_CONFLICTS_SQL,
    "quarantine_bad_flows": QUARANTINE_BAD_FLOWS_SQL,
    "harmonization_audit": HARMONIZATION_AUDIT_SQL,
    "harmonize_flows": HARMONIZE_FLOWS_SQL,
    "harmonize_new_batch": HARMONIZE_NEW_BATCH_SQL,
    "exporter_product_totals": EXPORTER_PRODUCT_TOTALS_SQL,
    "importer_product_totals": IMPORTER_PRODUCT_TOTALS_SQL,
    "exporter_year_totals": EXPORTER_YEAR_TOTALS_SQL,
    "importer_year_totals": IMPORTER_YEAR_TOTALS_SQL,
    "lane_year_totals": LANE_YEAR_TOTALS_SQL,
    "supplier_market_shares": SUPPLIER_MARKET_SHARES_SQL,
    "supplier_concentration": SUPPLIER_CONCENTRATION_SQL,
    "final_tariff_panel": FINAL_TARIFF_PANEL_SQL,
    "tariff_fill_audit": TARIFF_FILL_AUDIT_SQL,
    "fill_tariff_gaps": FILL_TARIFF_GAPS_SQL,
    "focal_product_totals": FOCAL_PRODUCT_TOTALS_SQL,
    "focal_heading_totals": FOCAL_HEADING_TOTALS_SQL,
    "product_ranks": PRODUCT_RANKS_SQL,
    "heading_ranks": HEADING_RANKS_SQL,
    "export_basket": EXPORT_BASKET_SQL,
    "basket_changes": BASKET_CHANGES_SQL,
    "focal_export_growth": FOCAL_EXPORT_GROWTH_SQL,
    "basket_flows": BASKET_FLOWS_SQL,
    "product_descriptions": PRODUCT_DESCRIPTIONS_SQL,
    "hs6_unit_values": HS6_UNIT_VALUES_SQL,
    "heading_effective_tariff": HEADING_EFFECTIVE_TARIFF_SQL,
    "heading_unit_values": HEADING_UNIT_VALUES_SQL,
    "lane_heading_totals": LANE_HEADING_TOTALS_SQL,
    "market_thresholds": MARKET_THRESHOLDS_SQL,
    "unit_value_spread": UNIT_VALUE_SPREAD_SQL,
    "market_iso_codes": MARKET_ISO_CODES_SQL,
    "diversion_candidates_hs6": DIVERSION_CANDIDATES_HS6_SQL,
    "diversion_scores_hs6": DIVERSION_SCORES_HS6_SQL,
    "diversion_scores_hs4": DIVERSION_SCORES_HS4_SQL,
    "score_material_share": SCORE_MATERIAL_SHARE_SQL,
    "score_export_diversions": SCORE_EXPORT_DIVERSIONS_SQL,
    "resume_after_stop": RESUME_AFTER_STOP_SQL,
    "rescore_years": RESCORE_YEARS_SQL,
    "scores_for_country": SCORES_FOR_COUNTRY_SQL,
    "score_level_counts": SCORE_LEVEL_COUNTS_SQL,
}
