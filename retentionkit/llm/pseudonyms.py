"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

A value that passes the checks of its kind -- a check digit, real octets, a
real date -- is mapped to another valid value by a keyed permutation (a Feistel
network) of all values of its format.  One key gives one mapping, so equal
values stay linked across documents, different values stay apart, and the holder
of the key can undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retentionkit.llm.columns import bounded_slices

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)  # the digit sum of twice each digit
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73049  # 1900 to 2099
_DATES = {"ymd": re.compile(r"(\d{4})([-/.])(\d\d)\2(\d\d)"), "dmy": re.compile(r"(\d\d)([-/.])(\d\d)\2(\d{4})")}

# what values look like, in the order in which kinds are tried
_KINDS = {
    "secret": r"""(?<![A-Za-z])(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?[\w+/=.-]{8,}""",
    "email": r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "date": r"(?<![\w/.-])(?:\d{4}(?P<ymd>[-/.])\d\d(?P=ymd)\d\d|\d\d(?P<dmy>[-/.])\d\d(?P=dmy)\d{4})(?![\w/-]|\.\d)",
    "iban": r"(?<!\w)(?-i:[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?!-?\w)",
    "phone": r"(?<![\w(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{2,4}[ .-]\d{3,4}(?:[ .-]\d{2,4})?(?![\w-])",
}
_PATTERNS = {kind: re.compile(pattern, re.IGNORECASE) for kind, pattern in _KINDS.items()}
_JOINING = _DIGITS + _UPPER + " ./()+-"  # what may stand between groups of one value, or of neighbours
_SPACED = ("iban", "card", "phone")  # may take in what follows them
_FOUND = re.compile("|".join(_KINDS.values()), re.IGNORECASE)

# every value holds one of these characters; the search stays within reach of them
_HINTS = re.compile(r"[0-9@=:](?:[^0-9@=:]{0,64}[0-9@=:])*")
_REACH = 64


class Permutation:
    """Keyed permutations of the numbers below any size, without fixed points."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key, digest_size=32).digest()

    def _feistel(self, x: int, bits: int, kind: str, rounds: range) -> int:
        half = (1 << bits) - 1
        left, right = x >> bits, x & half
        back = rounds.step < 0
        for i in rounds:
            known = left if back else right
            seed = f"{kind}|{bits}|{i}|{known}".encode()
            mixed = int.from_bytes(hashlib.blake2b(seed, key=self._key, digest_size=64).digest()) & half
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        return left << bits | right

    def _walk(self, x: int, size: int, kind: str, rounds: range) -> int:
        bits = max(1, -(-(size - 1).bit_length() // 2))
        while (x := self._feistel(x, bits, kind, rounds)) >= size:
            pass
        return x

    def apply(self, x: int, size: int, kind: str, step: int = 1) -> int:
        """Another number below `size`; a `step` of -1 undoes it.

        Moving on by one inside the permuted order never returns the number
        itself, so no value keeps its own name.
        """
        if size < 2:
            return x
        inside = self._walk(x, size, kind, range(8))
        return self._walk((inside + step) % size, size, kind, range(7, -1, -1))


def luhn_digit(digits: str) -> str:
    """The check digit that follows `digits`."""
    total = sum(_DOUBLED[int(d)] for d in digits[::-2]) + sum(map(int, digits[-2::-2]))
    return str(-total % 10)


def _fill(pattern: str, characters: str) -> str:
    """`pattern` with its letters and digits replaced one by one."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in pattern)


class Pseudonymizer:
    """Replaces personal values in texts; `step=-1` restores them."""

    def __init__(self, key: bytes, step: int = 1):
        self._permutation, self._step = Permutation(key), step

    def _number(self, x: int, size: int, kind: str) -> int:
        return self._permutation.apply(x, size, kind, self._step)

    def _digits(self, digits: str, kind: str) -> str:
        return str(self._number(int(digits), 10 ** len(digits), f"{kind}{len(digits)}")).zfill(len(digits))

    def _characters(self, value: str, kind: str) -> str:
        """Letters and digits permuted together; each keeps its class, hexadecimal strings stay so."""
        hexadecimal = re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value)
        sets = []
        for c in value:
            if hexadecimal:
                sets.append(_DIGITS + ("ABCDEF" if value.upper() == value else "abcdef"))
            else:
                sets.append(next((s for s in (_DIGITS, _LOWER, _UPPER) if c in s), c))
        x, size = 0, 1
        for c, s in zip(value, sets, strict=True):
            x, size = x * len(s) + s.index(c), size * len(s)
        x = self._number(x, size, f"{kind}|{[len(s) for s in sets]}")
        out = []
        for s in reversed(sets):
            x, at = divmod(x, len(s))
            out.append(s[at])
        return "".join(reversed(out))

    def secret(self, value: str) -> str:
        at = re.search(r"[=:]\s*[\"']?", value).end()
        return value[:at] + self._characters(value[at:], "secret")

    def email(self, value: str) -> str:
        name, _, host = value.partition("@")
        return f"{self._characters(name, f'email|{host.lower()}')}@{host}"

    def ip(self, value: str) -> str | None:
        octets = [int(x) for x in value.split(".")]
        if max(octets) > 255 or any(len(x) > 1 and x[0] == "0" for x in value.split(".")):
            return None
        return ".".join(map(str, self._number(int.from_bytes(bytes(octets)), 1 << 32, "ip").to_bytes(4)))

    def date(self, value: str) -> str | None:
        iso = _DATES["ymd"].fullmatch(value)
        found = iso or _DATES["dmy"].fullmatch(value)
        year, month, day = (found[1], found[3], found[4]) if iso else (found[4], found[3], found[1])
        try:
            at = datetime.date(int(year), int(month), int(day)).toordinal() - _FIRST_DAY
        except ValueError:
            return None
        if not 0 <= at < _DAYS:
            return None
        new = datetime.date.fromordinal(_FIRST_DAY + self._number(at, _DAYS, "date"))
        return new.strftime("%Y{0}%m{0}%d" if iso else "%d{0}%m{0}%Y").format(found[2])

    def iban(self, value: str) -> str | None:
        plain = value.replace(" ", "")
        as_number = lambda s: int("".join(str(int(c, 36)) for c in s))
        if plain != plain.upper() or as_number(plain[4:] + plain[:4]) % 97 != 1:
            return None
        account = self._characters(plain[4:].replace(" ", ""), f"iban{plain[:2]}")
        check = 98 - as_number(f"{account}{plain[:2]}00") % 97
        return _fill(value, f"{plain[:2]}{check:02}{account}")

    def ssn(self, value: str) -> str | None:
        area, group, serial = map(int, value.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return None
        areas = [a for a in range(1, 900) if a != 666]
        x = self._number((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, "ssn")
        return f"{areas[x // 9999 // 99]:03}-{x // 9999 % 99 + 1:02}-{x % 9999 + 1:04}"

    def card(self, value: str) -> str | None:
        digits = re.sub(r"\D", "", value)
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        new = self._digits(digits[:-1], "card")
        return _fill(value, new + luhn_digit(new))

    def phone(self, value: str) -> str | None:
        country = re.match(r"\+\d{1,3}(?=\D)|", value)[0]
        digits = re.sub(r"\D", "", value[len(country) :])
        if not 8 <= len(digits) + len(country) <= 15 or not (country or len(digits) == 10):
            return None
        return country + _fill(value[len(country) :], self._digits(digits, f"phone{country}"))

    def _cuts(self, text: str, start: int, end: int, high: int) -> bool:
        """Whether the last group of digits before `end` begins another value, such as an address or a date."""
        last = text.rfind(" ", start, end) + 1
        if not last:
            return False
        others = ((kind, p.match(text, last, high)) for kind, p in _PATTERNS.items() if kind != "phone")
        return any(other and other.end() > end and getattr(self, kind)(other[0]) for kind, other in others)

    def _value_at(self, text: str, start: int, high: int) -> tuple[str, int, str] | None:
        """Kind, end and pseudonym of the value that begins at `start`.

        What looks like one value may be a value and the words or numbers
        behind it, so shorter readings that end before a space count, too.  The
        longest valid one that cuts no other value is taken; for cards, those
        of up to 16 digits come first, as a short number often follows a card.
        """
        cutting = None
        for kind, pattern in _PATTERNS.items():
            found = pattern.match(text, start, high)
            ends = [found.end()] if found else []
            while ends and (shorter := text.rfind(" ", start, ends[-1])) > start:
                ends.append(shorter)
            if kind == "card":
                ends.sort(key=lambda end: sum(map(str.isdigit, text[start:end])) > 16)
            valid = (
                (kind, end, new)
                for end in ends
                if pattern.fullmatch(text[start:end]) and (new := getattr(self, kind)(text[start:end])) is not None
            )
            for value in valid:
                if kind not in _SPACED or not self._cuts(text, start, value[1], high):
                    return value
                cutting = cutting or value
        return cutting

    def _values(self, text: str, low: int, high: int) -> Iterator[tuple[int, str, int, str]]:
        """Start, kind, end and pseudonym of the values in a part of the text."""
        while found := _FOUND.search(text, low, high):
            if value := self._value_at(text, found.start(), high):
                yield found.start(), *value
                low = value[1]
            else:
                low = found.start() + 1

    def _renamed(self, text: str, run: list[tuple[int, str, int, str]]) -> str:
        """The text from the first value of a run to the last, with pseudonyms that are found again in their places.

        By chance, digits of a pseudonym may have a right check digit together
        with digits beside it, and could not be restored then.  The whole run
        moves on to its next pseudonyms until each is found as it was.
        """
        start, end = run[0][0], run[-1][2]
        kinds, new = [value[1] for value in run], [value[3] for value in run]
        gaps = [text[a[2] : b[0]] for a, b in zip(run, run[1:])] + [""]
        before, after = text[max(0, start - _REACH) : start], text[end : end + _REACH]
        before, after = before[len(before.rstrip(_JOINING)) :], after[: len(after) - len(after.lstrip(_JOINING))]
        alone = len(run) == 1 and not any(map(str.isalnum, before + after))
        for _ in range(1 if alone else 100):
            changed = "".join(part for pair in zip(new, gaps, strict=True) for part in pair)
            if alone:
                break
            at, places = len(before), []
            for kind, value, gap in zip(kinds, new, gaps, strict=True):
                places.append((at, kind, at + len(value)))
                at += len(value) + len(gap)
            around = before + changed + after
            if [value[:3] for value in self._values(around, 0, len(around))] == places:
                break
            new = [getattr(self, kind)(value) for kind, value in zip(kinds, new, strict=True)]
        return changed

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        runs, done, n = [], 0, 0
        for hint in _HINTS.finditer(text):
            low, high = max(done, hint.start() - _REACH), min(len(text), hint.end() + _REACH)
            while low > done and not text[low - 1].isspace():
                low -= 1
            while high < len(text) and not text[high].isspace():
                high += 1
            for value in self._values(text, low, high):
                apart = not runs or len(runs[-1]) == 16 or text[done : value[0]].strip(_JOINING)
                if not apart and {value[1], runs[-1][-1][1]}.isdisjoint(("secret", "email")):
                    runs[-1].append(value)
                else:
                    runs.append([value])
                done = value[2]
                n += 1
        parts, done = [], 0
        for run in runs:
            parts += [text[done : run[0][0]], self._renamed(text, run)]
            done = run[-1][2]
        return "".join([*parts, text[done:]]), n


def pseudonymize(docs: DataFrame, key: bytes, count_as: str | None = None, step: int = 1) -> DataFrame:
    """`docs` with the personal values in `text` replaced; all other columns stay.

    Replaced are card and account numbers with a right check digit, social
    security numbers, phone numbers, IPv4 addresses, full dates from 1900 to
    2099, the name in an e-mail address, and the value of a named secret or
    token.  `count_as` adds a column of that name with the number of replaced
    values (a column that has the name already is overwritten).  A NULL text
    stays NULL and counts 0.  `step=-1` with the same key restores the values.
    """
    source = docs.drop(count_as) if count_as else docs
    schema = T.StructType([*source.schema.fields, *([T.StructField(count_as, T.LongType())] if count_as else [])])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonymizer(key, step)
        for batch in bounded_slices(batches, "text"):
            at = batch.schema.get_field_index("text")
            new = [(None, 0) if t is None else names.replace(t) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([t for t, _ in new], batch.schema.field(at).type)
            if count_as:
                columns.append(pa.array([n for _, n in new], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return source.mapInArrow(replace, schema)
