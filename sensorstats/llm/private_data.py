"""Personal data in texts: e-mail and network addresses, payment cards, phone numbers and accounts.

One Aho-Corasick pass over a text finds anchors: at-signs, digits, plus signs,
address schemes and words that announce an identifier, such as "IBAN".  A small
parser for each kind of anchor then expands to both sides until the identifier ends,
and validates it.

``plain`` spans follow fixed patterns and do not overlap others of their kind:

* email ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``
* ip ``[0-9]+(\\.[0-9]+){3}`` with parts up to 255
* card: 16 to 19 digits, single spaces or hyphens between them, with a valid check digit
* phone: a plus sign and 8 to 15 digits, which spaces, dots, brackets and hyphens may separate

The parsers add what these patterns miss: addresses with accented letters or
written as "name (at) host (dot) org", IPv6, numbers announced by a word or a
scheme, bank accounts with valid check digits, and names with passwords in web
addresses.  Such a span is left out where another one covers it already.

Texts are searched whole.  Missing and empty texts have no spans.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.llm.common import whole_text
from sensorstats.llm.tokenizer_files import text_slices
from sensorstats.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "account")
PLAIN_KINDS = KINDS[:4]

_LETTERS_AND_DIGITS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
_LOCAL = _LETTERS_AND_DIGITS + "._%+-"
_DIGITS = "0123456789"

#: Words that announce a number, in English, German, French and Spanish, and the kind of number.
CUES = {
    "account": "account acct iban konto kontonummer compte cuenta passport reisepass passeport pasaporte ssn",
    "card": "card visa mastercard amex karte kreditkarte carte tarjeta",
    "phone": "phone telephone tel mobile fax telefon telefono teléfono téléphone",
}

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Letters of alphabets whose words are set apart by spaces.
_WIDE = r"0-9A-Za-zª-ºÀ-෿"
_WIDE_LOCAL = re.compile(rf"[{_WIDE}._%+-]*")
_WIDE_DOMAIN = re.compile(rf"[{_WIDE}-]+(?:\.[{_WIDE}-]+)*\.[A-Za-zÀ-෿]{{2,}}")
_SPELT_DOMAIN = re.compile(
    r"\s?([A-Za-z0-9-]+(?:(?:\s?[(\[{]dot[)\]}]\s?|\sdot\s)[A-Za-z0-9-]+)*(?:\s?[(\[{]dot[)\]}]\s?|\sdot\s|\.)[A-Za-z]{2,})\b", re.I
)
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_IP6 = re.compile(r"[0-9A-Fa-f:]+")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")
_BETWEEN = re.compile(r"(?:[\s.:#=]|(?:no|nr|num|number|nummer|numéro|número|is|ist|est|es)\b){1,12}", re.I)
_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9])+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    plain: bool


def _automaton() -> ahocorasick.Automaton:
    anchors = {"@": ("at", ""), "+": ("plus", ""), "://": ("login", ""), "tel:": ("cue", "phone"), "::": ("ip6", "")}
    anchors |= {d: ("digit", "") for d in _DIGITS} | {d + ".": ("dot", "") for d in _DIGITS}
    anchors |= {f"{d}:": ("ip6", "") for d in "0123456789abcdefABCDEF"}
    for sign in ("(at)", "[at]", "{at}", " at ", "(AT)", "[AT]", " AT "):
        anchors[sign] = ("spelt", "")
    for kind, words in CUES.items():
        for word in words.split():
            anchors |= {w: ("cue", kind) for w in (word, word.capitalize(), word.upper())}
    found = ahocorasick.Automaton()
    for text, (role, kind) in anchors.items():
        found.add_word(text, (role, kind, len(text)))
    found.make_automaton()
    return found


def _begin(text: str, end: int, signs: str, floor: int) -> int:
    """Where the run of ``signs`` that ends at ``end`` begins, ``floor`` at the least."""
    width = 64
    while True:
        start = max(floor, end - width)
        kept = len(text[start:end].rstrip(signs))
        if kept or start == floor:
            return start + kept
        width *= 4


def valid_check_digit(digits: str) -> bool:
    """The last digit of a card number makes the weighted digit sum a multiple of ten."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def valid_iban(text: str) -> bool:
    """The check digits of an international bank account number leave a remainder of one."""
    number = text.replace(" ", "")
    return 15 <= len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in _DIGITS)


class Finder:
    """Finds the spans of one text after the other."""

    def __init__(self) -> None:
        self._anchors = _automaton()

    def spans(self, text: str) -> list[Span]:
        """All spans, by kind as in KINDS, then by position."""
        plain, added = [], []
        done = dict.fromkeys(("at", "dot", "digit", "ip6"), 0)  # up to where each parser has read
        for last, (role, kind, length) in self._anchors.iter(text):
            if role == "digit":
                if last >= done["digit"]:
                    done["digit"] = self._digit_run(text, last, plain, added)
            elif role == "dot":
                if last >= done["dot"]:
                    start = _begin(text, last, _DIGITS, done["dot"])
                    if found := _IP.match(text, start):
                        done["dot"] = found.end()
                        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in found[0].split(".")):
                            plain.append(Span("ip", start, found.end(), True))
            elif role == "at":
                self._address(text, last, done, plain, added)
            elif role == "plus":
                found = _PHONE.match(text, last)
                if found and 8 <= len(_digits(found[0])) <= 15:
                    plain.append(Span("phone", last, found.end(), True))
            elif role == "ip6":
                if last >= done["ip6"]:
                    start = _begin(text, last, "0123456789abcdefABCDEF:", done["ip6"])
                    end = done["ip6"] = _IP6.match(text, start).end()
                    if _is_ip6(text, start, end):
                        added.append(Span("ip", start, end, False))
            else:
                added += getattr(self, f"_{role}")(text, last + 1 - length, last + 1, kind)
        order = {kind: i for i, kind in enumerate(KINDS)}
        return sorted(plain + _uncovered(added, plain), key=lambda s: (order[s.kind], s.start, s.end))

    @staticmethod
    def _digit_run(text: str, start: int, plain: list[Span], added: list[Span]) -> int:
        """A card number, or the bank account that the digits belong to; returns the end of the digits."""
        end = _DIGIT_RUN.match(text, start).end()
        if end - start >= 16:
            digits = _digits(text[start:end])
            if 16 <= len(digits) <= 19 and valid_check_digit(digits):
                plain.append(Span("card", start, end, True))
        if start >= 2 and text[start - 2 : start].isupper() and text[start - 2 : start].isascii():
            if not text[max(0, start - 3) : start - 2].isalnum():
                added += Finder._account(text, start - 2)
        return end

    @staticmethod
    def _account(text: str, start: int) -> list[Span]:
        """An international bank account number that begins here; words after it may look like a part of it."""
        found = _IBAN.match(text, start)
        end = found.end() if found else start
        while end - start >= 15:
            if not text[end : end + 1].isalnum() and valid_iban(text[start:end]):
                return [Span("account", start, end, False)]
            end = text.rfind(" ", start, end)
        return []

    @staticmethod
    def _address(text: str, at: int, done: dict[str, int], plain: list[Span], added: list[Span]) -> None:
        start = _begin(text, at, _LOCAL, done["at"])
        end = 0
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = done["at"] = domain.end()
            plain.append(Span("email", start, end, True))
        domain = _WIDE_DOMAIN.match(text, at + 1)
        low = max(0, at - 64)
        local = next(m for m in _WIDE_LOCAL.finditer(text, low, at) if m.end() == at)
        wide = Span("email", local.start(), domain.end() if domain else 0, False)
        if domain and wide.start < at and (wide.start < start or wide.end > end) and wide.start > low * (low > 0):
            added.append(wide)

    @staticmethod
    def _spelt(text: str, start: int, end: int, kind: str) -> list[Span]:
        """An address with its at-sign, and perhaps its dots, written as words."""
        domain = _SPELT_DOMAIN.match(text, end - (text[end - 1] == " "))
        if not domain or text[start] == " " and "dot" not in domain[1].lower():
            return []
        before = start - (text[start - 1 : start] == " ")
        local = _begin(text, before, _LOCAL, 0)
        return [Span("email", local, domain.end(1), False)] if local < before else []

    @staticmethod
    def _login(text: str, start: int, end: int, kind: str) -> list[Span]:
        """name:password before the host of a web address."""
        found = _LOGIN.match(text, end, end + 300)
        return [Span("account", end, found.end(), False)] if found else []

    @staticmethod
    def _cue(text: str, start: int, end: int, kind: str) -> list[Span]:
        """The number that a word announces."""
        if text[max(0, start - 1) : start].isalnum() or text[end - 1] != ":" and text[end : end + 1].isalnum():
            return []
        between = _BETWEEN.match(text, end)
        at = between.end() if between else end
        found = _NUMBER.match(text, at)
        if not found or text[found.end() : found.end() + 1].isalnum():
            return []
        digits = _digits(found[0])
        fits = {
            "account": 6 <= len(digits) <= 18,
            "card": 12 <= len(digits) <= 19 and valid_check_digit(digits),
            "phone": 7 <= len(digits) <= 15,
        }
        return [Span(kind, at, found.end(), False)] if fits[kind] else []


def _is_ip6(text: str, start: int, end: int) -> bool:
    address = text[start:end].rstrip(":")
    if len(address) < 8 or address.count(":") < 3 or not set(_DIGITS) & set(address):
        return False
    if text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
        return False
    try:
        return bool(ipaddress.IPv6Address(address))
    except ValueError:
        return False


def _uncovered(added: list[Span], plain: list[Span]) -> list[Span]:
    """The added spans that no other span covers."""
    spans = sorted(plain + added, key=lambda s: (s.start, -s.end, not s.plain))
    reach = accumulate((s.end for s in spans), max, initial=0)
    return [s for s, end in zip(spans, reach, strict=False) if not s.plain and s.end > end]


SPANS = "array<struct<kind: string, start: int, end: int, plain: boolean>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))


def with_spans(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of personal data in every text, in code points, ends exclusive."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder()
        for rows, texts in text_slices(batches):
            spans = pa.array([[s._asdict() for s in finder.spans(t)] for t in texts], _ARROW_SPANS)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), spans], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(find, f"doc_id {kind}, spans {SPANS}")


def masked(text: str, spans: list[Span]) -> str:
    """The text with the name of its kind in place of every span; overlapping spans become one."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            out += [text[at : span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def _plain_count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain spans of personal data per document by kind, their digest, and the list of all spans."""
    found = with_spans(read_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    digest = F.sha2(_listed(plain), 256).alias("base_sha256")
    return found.select("doc_id", *map(_plain_count, PLAIN_KINDS), digest, _listed(F.col("spans")).alias("spans"))
