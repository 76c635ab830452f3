"""Find and mask personal data: e-mail and network addresses, card, phone and account numbers, logins and secrets.

Method: anchor expansion.  One Aho-Corasick pass over a text stops at at-signs,
plus signs, digits, URL schemes and words that announce an identifier; a local
parser then expands each stop to the whole identifier and validates it.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Kinds in the order in which spans are listed: those with a fixed pattern, then those that need a cue.
PATTERN_KINDS = ("email", "ip", "card", "phone")
CUED_KINDS = ("account", "login", "secret")

# Words that announce an identifier, by the kind that follows them.
CUES = {
    "account": ("account", "iban", "passport", "ssn"),
    "secret": ("api_key", "apikey", "password", "passwd", "secret", "token"),
}

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
# A cue is followed by its identifier directly or after "is", "no", "number", a colon or an equals sign.
_ACCOUNT = re.compile(r"(?:\s+(?:is|no\.?|number))?\s{0,3}[:=#]?\s{0,3}(?P<value>(?=[A-Za-z]{0,4}[0-9])[A-Za-z0-9]+(?:[ -][0-9]{2,})*)", re.IGNORECASE)
_SECRET = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?(?P<value>[^\s"']{8,})""")
_ACCOUNT_CHARS = 6

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum of payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign, parser in (("@", "email"), ("+", "phone"), ("://", "login"), *((digit, "number") for digit in "0123456789")):
        automaton.add_word(sign, parser)
    for kind, cues in CUES.items():
        for cue in cues:
            for spelling in (cue, cue.upper(), cue.capitalize()):
                automaton.add_word(spelling, kind)
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """(kind, start, end) of all personal data in a text, by kind and start; positions count code points.

    Within a kind, spans are the leftmost ones that do not overlap.  A candidate
    that fails its check (address parts above 255, a wrong number of digits or
    checksum) is dropped, and the search goes on after it.
    """
    found: list[Span] = []
    after = dict.fromkeys((*PATTERN_KINDS, *CUED_KINDS), 0)

    def keep(kind: str, start: int, end: int, valid: bool = True) -> None:
        after[kind] = end
        if valid:
            found.append((kind, start, end))

    for last, anchor in _anchors().iter(text):
        if anchor == "number":
            if last >= after["ip"]:
                if match := _IP.match(text, last):
                    keep("ip", last, match.end(), all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match[0].split(".")))
                else:  # nor does it match from a later digit of the same run
                    after["ip"] = _DIGITS.match(text, last).end()
            if last >= after["card"] and (match := _CARD.match(text, last)):
                digits = match[0].replace(" ", "").replace("-", "")
                keep("card", last, match.end(), 16 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "email":
            start = last
            while start > after["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < last and (match := _DOMAIN.match(text, last + 1)):
                keep("email", start, match.end())
        elif anchor == "phone":
            if last >= after["phone"] and (match := _PHONE.match(text, last)):
                keep("phone", last, match.end(), 8 <= sum(char.isdigit() for char in match[0]) <= 15)
        elif anchor == "login":
            if last >= after["login"] and (match := _LOGIN.match(text, last + 1)):
                keep("login", last + 1, match.end())
        elif last >= after[anchor] and (match := (_ACCOUNT if anchor == "account" else _SECRET).match(text, last + 1)):
            keep(anchor, match.start("value"), match.end("value"), anchor == "secret" or len(match["value"]) >= _ACCOUNT_CHARS)
    order = {kind: i for i, kind in enumerate(after)}
    return sorted(found, key=lambda span: (order[span[0]], span[1]))


def mask_text(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind in angle brackets; of overlapping spans the first names it."""
    out, done = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda span: (span[1], -span[2])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def _per_text(function: Callable, kind: pa.DataType) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: pa.array([None if text is None else function(text) for text in texts.to_pylist()], kind)


def personal_data(text: Column) -> Column:
    """All spans of personal data in a text column; empty for a null or empty text."""
    as_rows = _per_text(lambda text: [dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_spans(text)], _SPANS_ARROW)
    return F.coalesce(arrow_udf(as_rows, SPANS_TYPE)(text), F.array().cast(SPANS_TYPE))


def masked(text: Column) -> Column:
    """A text column with its personal data masked; null stays null, and clean texts stay as they are."""
    return arrow_udf(_per_text(mask_text, pa.string()), "string")(text)
