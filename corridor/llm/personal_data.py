"""Personal data by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs,
digits, "://" and cue words such as "account". From each anchor a small parser
reads outwards to the borders of the e-mail address, number, web address or
account identifier and checks it. Text without anchors is never parsed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridor.llm.common import keeps_extra_columns, read_table

# In the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "url", "account"]
BASE_KINDS = KINDS[:4]

# Words after which an identifier of a person's account may follow.
CUES = ["account", "iban", "passport", "password", "token", "ssn", "user id", "customer id", "konto", "compte", "cuenta"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = re.compile(r"(?:https?|ftp|ssh|mailto)$", re.I)
ADDRESS = re.compile(r"://[^\s<>\"'|]*[^\s<>\"'|.,;:!?)\]}*$%&#]")
# A label or sign that introduces an identifier, then the identifier: in groups like a bank account, or one word.
ACCOUNT = re.compile(
    r"((?i: (?:number|no\.?|nr\.?|id)(?![a-z]))?[ \t]{0,2}[:=#]?)[ \t]{0,2}[\"']?"
    r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9_-])|[A-Za-z0-9_-]{6,})"
)
BANK_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
BANK_CUES = {"account", "iban", "konto", "compte", "cuenta"}
YEARS_OR_DATE = re.compile(r"(?:19|20)[0-9]{2}[-_][0-9]{2,4}(?:[-_][0-9]{2})?")

SPANS = "array<struct<kind:string,start:long,end:long>>"


def build_anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for sign in ["@", "+", "://", *"0123456789"]:
        anchors.add_word(sign, ("digit" if sign.isdigit() else sign, len(sign)))
    for cue in CUES:
        for spelt in {cue, cue.capitalize(), cue.upper()}:
            anchors.add_word(spelt, ("cue", len(spelt)))
    anchors.make_automaton()
    return anchors


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_bank_check(code: str) -> bool:
    """Check digits of an international bank account number: moved to the end, with letters from 10 on, it leaves 1 modulo 97."""
    code = code.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def account_length(found: str, cue: str, introduced: bool) -> int:
    """Characters of `found` that are an account identifier, 0 if it is none.

    What looks like an international bank account number must pass its check;
    capitals that follow it are left out. Others need four digits and may be no
    years or date, and a short plain number needs a label or sign before it.
    """
    if cue in BANK_CUES and BANK_ACCOUNT.match(found):
        ends = [i for i in range(len(found), 14, -1) if i == len(found) or found[i] == " "]
        return next((i for i in ends if passes_bank_check(found[:i])), 0)
    word = found.split(" ")[0]
    short = word.isdigit() and len(word) < 8 and not introduced
    return 0 if short or len(_only_digits(word)) < 4 or YEARS_OR_DATE.fullmatch(word) else len(word)


def _only_digits(found: str) -> str:
    return "".join(DIGITS.findall(found))


def find_spans(text: str | None, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by start and then by the order of KINDS.

    Matches of one kind never overlap; a candidate that fails its check is
    passed over as a whole. A null text has no spans.
    """
    spans: list[tuple[str, int, int]] = []
    free = dict.fromkeys(KINDS, 0)  # by kind: the position from which the next match may start
    for last, (anchor, length) in anchors.iter(text or ""):
        at = last - length + 1
        if anchor == "digit":
            if at >= free["ip"]:
                if found := IP.match(text, at):
                    free["ip"] = found.end()
                    parts = [p.lstrip("0") for p in found.groups()]
                    if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                        spans.append(("ip", at, found.end()))
                else:
                    free["ip"] = DIGITS.match(text, at).end()
            if at >= free["card"]:
                found = CARD.match(text, at)
                free["card"] = found.end() if found else at + 1
                if found and 14 <= len(digits := _only_digits(found[0])) <= 19 and passes_luhn(digits):
                    spans.append(("card", at, found.end()))
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at)):
                free["email"] = found.end()
                spans.append(("email", start, found.end()))
        elif anchor == "+":
            if (found := PHONE.match(text, at)) and 10 <= len(_only_digits(found[0])) <= 15:
                spans.append(("phone", at, found.end()))
        elif anchor == "://":
            scheme, found = SCHEME.search(text, max(free["url"], at - 6), at), ADDRESS.match(text, at)
            if scheme and found:
                free["url"] = found.end()
                spans.append(("url", scheme.start(), found.end()))
        elif at >= free["account"] and not (at and text[at - 1].isalnum()):
            found = ACCOUNT.match(text, last + 1)
            if found and (size := account_length(found[2], text[at : last + 1].lower(), bool(found[1].strip()))):
                free["account"] = found.start(2) + size
                spans.append(("account", found.start(2), found.start(2) + size))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_data(docs: DataFrame) -> DataFrame:
    """The columns of `docs` other than text, and `spans`: what was found in the whole text.

    A null or empty text has an empty list; repeated rows are treated alike.
    """
    rest = [c for c in docs.columns if c not in ("text", "spans")]
    kept = docs.select(*rest, "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = build_anchors()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for rows in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py(), anchors)] for t in rows["text"]]
            yield pa.RecordBatch.from_arrays([*map(rows.column, rest), pa.array(spans, kind)], names=[*rest, "spans"])

    return kept.mapInArrow(find, docs.select(rest).withColumn("spans", F.lit(None).cast(SPANS)).schema)


@keeps_extra_columns
def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with all its columns, personal data in `text` replaced by its kind in brackets. Null texts stay null."""
    names = docs.columns

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = build_anchors()
        for rows in batches:
            texts = [t.as_py() for t in rows["text"]]
            masked = pa.array([t and mask_spans(t, find_spans(t, anchors)) for t in texts], rows["text"].type)
            yield pa.RecordBatch.from_arrays([masked if c == "text" else rows[c] for c in names], names=names)

    return docs.mapInArrow(mask, docs.schema)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
