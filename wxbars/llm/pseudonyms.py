"""Format-preserving pseudonyms for personal data.

Numbers, dates and addresses that pass the checks of their format are replaced
by others of the same format.  A keyed Feistel network permutes all values of a
format, so equal values get equal pseudonyms in every document, different ones
stay different, and whoever holds the key can undo it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import shake_128
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROUNDS = 8
PART = 128             # characters of a long value that are permuted at once
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

# One alternative per kind.  What matches is checked again before it is replaced.
KINDS = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Fa-f]*\d)(?:[a-f0-9]{32,}|[A-F0-9]{32,})(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<!\d)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<!\d)(?<!\d[./-])(?:\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?![./-]?\d)",
    "ssn": r"(?<!\d)(?<!\d-)\d{3}-\d\d-\d{4}(?!-?\d)",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}"
            r"|\d{4}(?P<gap2>[ -])\d{6}(?P=gap2)\d{5})(?!\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(\d{1,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
             r"|(?<![\w+])\+\d{1,3}[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\.?\d)"
             r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
}
PATTERN = re.compile("|".join(f"(?P<{kind}>{text})" for kind, text in KINDS.items()))
ALONE = {kind: re.compile(text) for kind, text in KINDS.items()}

# Characters of an IBAN by country.
IBAN_LENGTHS = {country: int(length) for length, countries in (item.split(":") for item in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG "
    "25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV "
    "29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split())
    for country in countries.split(",")}

# Days after the first, apart by whether the number of the day can't be a month.  Each
# part is permuted by itself, so that a pseudonym of 25/12 is read day first again.
DAYS = [[n for n in range((LAST_DAY - FIRST_DAY).days + 1)
         if ((FIRST_DAY + timedelta(n)).day > 12) == late] for late in (False, True)]
# Country codes of one and two digits; all others have three.
SHORT_CODES = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")


class Feistel:
    """Keyed permutation of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = key

    def _noise(self, kind: str, turn: int, value: int, size: int) -> int:
        width = size.bit_length() // 8 + 9
        text = f"{kind}|{turn}|{value}".encode()
        head = len(self.key).to_bytes(4, "big") + self.key
        return int.from_bytes(shake_128(head + text).digest(width), "big") % size

    def permute(self, value: int, size: int, kind: str, undo: bool = False) -> int:
        """The value's partner below `size`; with `undo` the way back.

        The halves are residues of a grid that is slightly too large, so a
        value that lands outside is permuted again until it is inside.
        """
        a = isqrt(size - 1) + 1 if size > 1 else 1
        sides = (a, -(-size // a))
        while True:
            halves = [value % a, value // a]
            for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
                side = turn % 2
                noise = self._noise(kind, turn, halves[1 - side], sides[side])
                halves[side] = (halves[side] + (-noise if undo else noise)) % sides[side]
            value = halves[1] * a + halves[0]
            if value < size:
                return value


def luhn_digit(payload: str) -> str:
    """Check digit that completes a card number."""
    total = 0
    for i, c in enumerate(reversed(payload)):
        total += int(c) if i % 2 else sum(divmod(2 * int(c), 10))
    return str(-total % 10)


def _iban_checksum(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


class Pseudonyms:
    """Replaces the values of one text; the same key gives the same values."""

    def __init__(self, key: bytes, undo: bool = False):
        self.network, self.undo = Feistel(key), undo

    def _swap(self, value: int, size: int, kind: str) -> int:
        return self.network.permute(value, size, kind, self.undo)

    def _characters(self, text: str, kind: str) -> str:
        """Letters become letters of the same case, digits digits; the rest and
        the length stay."""
        if len(text) > PART:
            return "".join(self._characters(text[i:i + PART], kind) for i in range(0, len(text), PART))
        groups = {"0": "0123456789", "a": "abcdefghijklmnopqrstuvwxyz",
                  "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
        sets = [next((g for g in groups.values() if c in g), None) for c in text]
        value, size = 0, 1
        for c, group in zip(text, sets):
            if group:
                value, size = value * len(group) + group.index(c), size * len(group)
        layout = "".join(c if g is None else g[0] for c, g in zip(text, sets))
        value, out = self._swap(value, size, f"{kind}:{layout}"), []
        for c, group in zip(reversed(text), reversed(sets)):
            if group:
                value, at = divmod(value, len(group))
                c = group[at]
            out.append(c)
        return "".join(reversed(out))

    def _digits(self, text: str, change: Callable[[str], str | None]) -> str | None:
        """Apply `change` to the digits and put them back between the separators."""
        new = change(re.sub(r"\D", "", text))
        if new is None:
            return None
        digits = iter(new)
        return re.sub(r"\d", lambda _: next(digits), text)

    def _number(self, digits: str, kind: str) -> str:
        return f"{self._swap(int(digits), 10 ** len(digits), f'{kind}{len(digits)}'):0{len(digits)}}"

    def email(self, text: str) -> str:
        # Addresses that differ in case only are one address.
        name, _, host = text.lower().rpartition("@")
        domain, _, top = host.rpartition(".")
        new = f"{self._characters(name, 'name')}@{self._characters(domain, 'domain')}.{top}"
        return "".join(c.upper() if old.isupper() else c for c, old in zip(new, text))

    def secret(self, text: str) -> str:
        parts = [text[i:i + PART] for i in range(0, len(text), PART)]
        new = "".join(f"{self._swap(int(p, 16), 16 ** len(p), f'hex{len(p)}'):0{len(p)}x}"
                      for p in parts)
        return new.upper() if text.isupper() else new

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if not 15 <= len(plain) <= 34 or f"{_iban_checksum(country, account):02}" != check:
            return None
        account = self._characters(account, country)
        new = iter(f"{country}{_iban_checksum(country, account):02}{account}")
        return re.sub(r"\S", lambda _: next(new), text)

    def ip(self, text: str) -> str | None:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        value = self._swap(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
        return ".".join(map(str, value.to_bytes(4, "big")))

    def date(self, text: str) -> str | None:
        numbers = [int(n) for n in re.findall(r"\d+", text)]
        # With slashes the month comes first, unless only the second number can be one.
        day_first = "/" in text and numbers[0] > 12
        order = (0, 1, 2) if "-" in text else (2, 1, 0) if "." in text or day_first else (2, 0, 1)
        try:
            day = date(*(numbers[i] for i in order))
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        days = DAYS[day.day > 12]
        place = bisect_left(days, (day - FIRST_DAY).days)
        day = FIRST_DAY + timedelta(days[self._swap(place, len(days), f"date{len(days)}")])
        return day.strftime("%Y-%m-%d" if "-" in text else "%d.%m.%Y" if "." in text
                            else "%d/%m/%Y" if day_first else "%m/%d/%Y")

    def ssn(self, text: str) -> str | None:
        if text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000":
            return None
        areas = [a for a in range(1, 900) if a != 666]
        value = (areas.index(int(text[:3])) * 99 + int(text[4:6]) - 1) * 9999 + int(text[7:]) - 1
        value, serial = divmod(self._swap(value, len(areas) * 99 * 9999, "ssn"), 9999)
        area, group = divmod(value, 99)
        return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"

    def card(self, text: str) -> str | None:
        def change(digits: str) -> str | None:
            if luhn_digit(digits[:-1]) != digits[-1]:
                return None
            payload = self._number(digits[:-1], "card")
            return payload + luhn_digit(payload)
        return self._digits(text, change)

    def phone(self, text: str) -> str | None:
        if not 8 <= sum(c.isdigit() for c in text) <= 15:
            return None
        def change(digits: str) -> str:
            # The country code stays, and is found in any notation.
            short = SHORT_CODES.match(digits)
            code = 0 if text[0] != "+" else short.end() if short else 3
            return digits[:code] + self._number(digits[code:], "phone")
        return self._digits(text, change)

    def _readings(self, kind: str, text: str) -> Iterator[str]:
        """What a match may hold from its start on: an IBAN of its country's
        length, all of it, or less by one group after the other."""
        if kind == "iban":
            ends = [m.end() for m in re.finditer(r"\S", text)]
            length = IBAN_LENGTHS.get(text[:2], len(ends))
            if length < len(ends):
                yield text[:ends[length - 1]]
        yield text
        for gap in reversed(list(re.finditer(r"[ .-]", text))):
            if ALONE[kind].fullmatch(text[:gap.start()]):
                yield text[:gap.start()]

    def replace(self, text: str) -> tuple[str, int]:
        """The text with its values replaced, and how many were."""
        if not re.search(r"[\d@]", text):
            return text, 0
        pieces, count, done, at = [], 0, 0, 0
        while match := PATTERN.search(text, at):
            kind = next(k for k in KINDS if match[k] is not None)
            # Where nothing passes, a value may still begin inside the match.
            at = match.start() + 1
            for part in self._readings(kind, match[0]):
                new = getattr(self, kind)(part)
                if new is not None:
                    pieces += text[done:match.start()], new
                    done = at = match.start() + len(part)
                    count += 1
                    break
        return "".join(pieces) + text[done:], count


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text",
                 count_col: str | None = None, undo: bool = False) -> DataFrame:
    """The rows with the personal data in `text_col` replaced, other columns as
    they are.  `count_col` adds the number of replaced values.

    A null text stays null and an empty one empty.  Numbers that fail the check
    of their format, such as a card number's check digit, are left alone.
    `undo` restores the text that the same key has changed.  Only a value that
    follows other groups of its kind's characters, such as a card number after
    four more digits, may be read from an earlier start then and not come back.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    layout = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()),
                           T.StructField("n", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key, undo)
        for batch in batches:
            found = [(None, 0) if t is None else names.replace(t)
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([t for t, _ in found], pa.string()),
                 pa.array([n for _, n in found], pa.int64())], names=["row", "text", "n"])

    # The old text need not travel with its row.
    rows = rows.withColumn("row", F.col("row").withField(text_col, F.lit(None).cast("string")))
    changed = rows.mapInArrow(run, layout)
    columns = [(F.col("text") if c == text_col else F.col("row")[c]).alias(c)
               for c in docs.columns if c != count_col]
    return changed.select(*columns, *([F.col("n").alias(count_col)] if count_col else []))
