"""Finds personal data by expanding anchors.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, URL schemes and identifier cues, the last two in any case.  From each anchor
a small parser expands to the boundaries of an address or number and validates it, so text without anchors costs one
step a character.  Matches of a kind don't overlap, and the leftmost wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.llm.frames import id_and_text, own_id

KINDS = ("email", "ip", "card", "phone", "login_url", "account")
CUES = ("account", "acct", "iban", "passport", "customer id", "user id", "user_id", "ssn")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
IDENTIFIER = re.compile(r"(?: ?(?i:no\.?|number|nr\.?))? ?[:=#]? ?([A-Z]{0,4}[0-9](?:[ -]?[A-Z0-9]){5,33})\b")


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, ("digit" if sign.isdigit() else sign, 1))
    for scheme in ("http://", "https://", "ftp://", "ssh://"):
        found.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def lowered(text: str) -> str:
    """The text in lower case, without the few letters that would grow longer by it."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(low if len(low := c.lower()) == 1 else c for c in text)


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind in the order of KINDS, then start."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # where the last match of a kind ended, valid or not
    last_digit = -2
    for at, (anchor, size) in anchors().iter(lowered(text)):
        if anchor == "digit":
            first = at != last_digit + 1
            last_digit = at
            if not first:
                continue  # a later start in a run of digits can't match where the first doesn't
            if at >= done["ip"] and (m := IP.match(text, at)):
                done["ip"] = m.end()
                if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                    spans["ip"].append(m.span())
            if at >= done["card"] and (m := CARD.match(text, at)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    spans["card"].append(m.span())
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                spans["email"].append((start, m.end()))
        elif anchor == "+":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                done["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans["phone"].append(m.span())
        elif anchor == "scheme":
            if at >= done["login_url"] and (m := LOGIN.match(text, at + 1)):
                done["login_url"] = m.end()
                spans["login_url"].append((at + 1 - size, m.end()))
        elif at >= done["account"] and not text[at - size:at - size + 1].isalnum() and (m := IDENTIFIER.match(text, at + 1)):
            done["account"] = m.end()
            if sum(c.isdigit() for c in m[1]) >= 6:
                spans["account"].append(m.span(1))
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (array of kind, start, end; code points, end exclusive) of every whole text.

    A null or empty text has no spans.  Rows with null ids or repeated ones are searched like any other; an empty table
    gives no rows and other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_spans(text)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(SPAN))], names=["doc_id", "spans"])

    return (id_and_text(docs).mapInArrow(search, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")
            .select(own_id(), "spans"))


def masked(text: str) -> str:
    """The text with each span of personal data replaced by its kind in angle brackets; of overlapping ones, the first."""
    out, end = [], 0
    for start, stop, kind in sorted((start, stop, kind) for kind, start, stop in find_spans(text)):
        if start >= end:
            out += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all rows and other columns stay, null texts too."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return docs.withColumn("text", mask("text"))
