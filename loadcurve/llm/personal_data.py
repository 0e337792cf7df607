"""Personal data in texts: fixed formats, and candidates judged by boosted trees.

E-mail and IP addresses, card numbers and international phone numbers have
formats that can be checked, and are always reported.  Beyond those,
generous generators propose spans that may overlap: any word with a digit in
it, each part of such a word, any long group of digits, and with or without
digits what follows an assignment or a word such as "password".  Boosted trees judge each by its format
and by the words before it.  A threshold, calibrated on examples the trees
have not seen, selects what is reported; of overlapping spans the likeliest.

No table says where personal data is, so the trees learn from example
phrases that this module composes: credentials and numbers of many formats
against versions, dates, prices and the like.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcurve.llm.boosted_trees import boost, probability

FIXED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FIXED_KINDS, "secret", "number")
# A span is (kind, start, end) in characters, the end exclusive.
Span = tuple[str, int, int]

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD_WITH_DIGIT = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
# What lies between separators; "=" at the end of a value pads it.
_PART = re.compile(r"[^=:&,;\"'`]++(?:=++(?![^&,;\"'`]))?")
_ASSIGNED = re.compile(r"[=:][\x20\t]*+[\"'`]?+([^\s=:&,;\"'`]{6,}+)")
_CREDENTIAL_WORDS = ("pass", "pwd", "token", "secret", "key", "auth", "credential", "login")
_CREDENTIAL = re.compile("|".join(_CREDENTIAL_WORDS), re.I)
# From within a word to its end, and the word after it, which is left to be searched too.
_NEXT_WORD = re.compile(r"\S*+(?=\s++(?:(?:is|was)\s++)?(\S{6,}+))?")
_DIGIT_GROUP = re.compile(r"(?<![0-9.])\(?[0-9][0-9\x20().-]{6,30}[0-9](?![0-9])")


def _emails(text: str) -> list[Span]:
    """Works outwards from each @, so a long text without one costs nothing."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    return spans


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Spans whose format and check can be verified, by kind and then by place."""
    spans = _emails(text)
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0]) if m.end() - m.start() < 40 else ""
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _after_credential_words(text: str) -> Iterator[tuple[int, int]]:
    """Places of the words that follow one with a credential word in it."""
    small = text.lower()
    if len(small) != len(text):
        # A few capitals have small forms of two characters, which would shift the places.
        small = "".join(c.lower() if c.isascii() else c for c in text)
    for name in _CREDENTIAL_WORDS:
        at = small.find(name)
        while at >= 0:
            m = _NEXT_WORD.match(text, at)
            if m[1]:
                yield m.span(1)
            at = small.find(name, m.end())


def candidates(text: str) -> list[Span]:
    """Spans that may hold a credential or an unusual number; they may overlap."""
    found = {}

    def propose(start: int, end: int) -> None:
        while start < end and text[start] in "\"'`([{<":
            start += 1
        while start < end and text[end - 1] in "\"'`)]}>.,;:!?":
            end -= 1
        if end - start >= 6:
            found["secret", start, end] = True

    has_digit = _DIGIT.search(text)
    for m in _WORD_WITH_DIGIT.finditer(text) if has_digit else ():
        word, offset = m[0], m.start()
        value = max(word.rstrip("=").rfind("="), word.rfind(":", 0, -1)) + 1
        propose(offset, m.end())
        propose(offset + value, m.end())
        for part in _PART.finditer(word):
            if _DIGIT.search(part[0]):
                propose(offset + part.start(), offset + part.end())
    for m in _ASSIGNED.finditer(text):
        propose(*m.span(1))
    for place in _after_credential_words(text):
        propose(*place)
    return [*found] + [("number", *m.span()) for m in (_DIGIT_GROUP.finditer(text) if has_digit else ())]


FEATURES = ("length", "digits", "capitals", "hexadecimals", "changes between letters and digits", "distinct characters",
            "separators", "groups", "after a credential word", "after a contact word", "after an assignment",
            "leading capitals", "is a digit group", "assigned to a credential's name", "capitals after small letters",
            "letters outside a to z", "assignments")
_CREDENTIAL_NAME = re.compile(r"(?:passw(?:or)?d|passphrase|pwd|secret|token|credentials?|(?<![a-z])(?:pass|auth|login)"
                              r"|(?:api|access|private|auth)[_-]?key)[\"']?\s*[=:]\s*[\"'`]?$", re.I)
_CONTACT = re.compile(r"phone|tel|call|fax|mobile|ssn|iban|account|passport", re.I)


def features(text: str, span: Span) -> list[float]:
    """What the trees know of a span: its format and the 24 characters before it."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - 24):start]
    size = len(value)
    digit = [c.isdigit() for c in value]
    return [size, sum(digit) / size, sum(map(str.isupper, value)) / size,
            sum(c in "0123456789abcdef" for c in value) / size,
            sum(a != b for a, b in zip(digit, digit[1:])) / size, len(set(value)), sum(not c.isalnum() for c in value),
            len(re.findall(r"[0-9]+", value)), bool(_CREDENTIAL.search(before)), bool(_CONTACT.search(before)),
            bool(re.search(r"[=:]\s*[\"']?$", before)), len(re.match(r"[A-Z]*", value)[0]), kind == "number",
            bool(_CREDENTIAL_NAME.search(before)), len(re.findall(r"[a-z][A-Z]", value)),
            sum(c.isalpha() and not c.isascii() for c in value) / size, len(re.findall(r"[=:]+[^=:]", value))]


def _examples(seed: int, count: int) -> tuple[list[tuple[str, Span]], np.ndarray]:
    """Made-up phrases with a span each, and whether it is personal.

    In a format, # stands for a digit, ? for a lower-case letter, ^ for a capital,
    x for a hexadecimal digit, ~ for a capital or digit, * for any letter or digit
    and 々 for a letter of a script without spaces.
    Where | sets off a part, only that part is personal, and a single word
    only as a whole.
    """
    personal = ["password=|" + "x" * 18, 'token = "|' + "x" * 40 + '|"', "AKIA" + "~" * 16, "api_key: |" + "*" * 32,
                "secret=|" + "*" * 24, "ghp_" + "*" * 36, "pwd: |*********#", "auth |" + "*" * 28, "x" * 32, "x" * 40,
                "/????api_key=|" + "x" * 20 + "|&page=#",
                "https://????????.com/????token=|" + "*" * 24 + "|&????=??????",
                '{"password":"|' + "x" * 16 + '|","id":#}', '{"id":###,"secret":"|' + "*" * 20 + '|"}',
                "user=??????;password=|********##|;port=####", "password=|^??????^????^??????",
                "password=|????????????", 'password: "|^????^???????|"', '{"password":"|^???????^?????|","id":#}',
                "passphrase |^??????^????^??????", "password is |^????^?????^???????", "secret=|????????-????-??????",
                "token: |" + "*" * 12 + "^^^???^?^?",
                *("eyJ" + "*" * 33 + ".eyJ" + "*" * size + "." + "*" * 43 for size in (60, 300, 700)),
                *("private_key=|" + "*" * size + "==" for size in (300, 800, 1600)), "*" * 600, "(###) ###-####",
                "phone ###-###-####", "tel ### ### ####", "ssn ###-##-####", "### ## ####",
                "iban ^^## #### #### #### ####", "^^####################"]
    harmless = ["version #.#.", "#.#.#", "####-##-##", "##.##.####", "##:##:##", "#,###,###", "$##.##", "####-####",
                "??????##", "covid-##", "^^-####", "figure#.##", "##########", "##%", "#### ####", "v#.##.#-beta#",
                "?????#?????", "## ## ##", "key####", "page ###-###", "https://????????.com/####/??????",
                "https://????????.com/?????page=##&????=???????#", '{"id":#######,"????":"??????##"}',
                "width:####px;height:####px", "key: ????????", "note: ????????????", "author=^???????",
                "title: ^???????^????", "name=????????", "????=^??????^?????", 'type="password" ??????="????????"',
                "password ????????", "token ??????????", "secret ^???????", "TOKEN ^^^^^^^^", "keys ^???^?????",
                "password: string", "passing ????????????", "https://????????.com/?????????",
                *("々" * size + "####" + "々" * size for size in (4, 30, 400)),
                *(",".join(["##.#"] * size) for size in (5, 100, 300)),
                *("-".join(["??????"] * size) + "-##" for size in (4, 90)), "#" * 500, "?#" * 300, "file_####_??.txt",
                "################", "#### #### #### ####", "####-####-####-####", "####.####.##", "?????????????????##",
                "^^^^^^^ ##.##.##", "#### - ####"]
    letters = {"#": string.digits, "?": string.ascii_lowercase, "^": string.ascii_uppercase, "x": "0123456789abcdef",
               "~": string.ascii_uppercase + string.digits, "*": string.ascii_letters + string.digits,
               "々": "".join(map(chr, range(0x4E00, 0x4F00)))}
    rng, rows, labels = random.Random(seed), [], []
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 10))) for _ in range(200)]
    for _ in range(count):
        label = rng.random() < 0.5
        form = rng.choice(personal if label else harmless)
        # "x" is a placeholder only in runs, so that words keep theirs.
        value = "".join(rng.choice(letters[c]) if c in letters and (c != "x" or "xx" in form) else c for c in form)
        before, inside, after = (["", value] if "|" not in value else value.split("|")) + [""] * (value.count("|") < 2)
        lead = " ".join(rng.choices(words, k=4)) + " "
        text = lead + before + inside + after + " " + " ".join(rng.choices(words, k=3))
        first = len(lead) + len(before)
        for span in candidates(text):
            if span[1] < len(text) and span[2] > len(lead):
                rows.append((text, span))
                labels.append(label and first <= span[1] and span[2] <= first + len(inside)
                              and (" " in inside or span[2] - span[1] == len(inside)))
    return rows, np.array(labels, float)


@lru_cache(maxsize=1)
def train_judge(false_alarms: float = 0.002) -> tuple[tuple, float]:
    """Boosted trees over ``FEATURES``, and the threshold that harmless spans rarely reach."""
    rows, y = _examples(seed=1, count=4000)
    model = boost(np.array([features(*row) for row in rows], float), y, rounds=40, depth=4)
    rows, y = _examples(seed=2, count=2000)
    chances = probability(np.array([features(*row) for row in rows], float), model)
    return model, float(np.clip(np.quantile(chances[y == 0], 1 - false_alarms), 0.5, 0.99))


class Taken:
    """Spans that don't overlap each other, kept in order so that a look-up takes a binary search."""

    def __init__(self, spans: list[Span] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda span: span[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlaps(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.ends[before - 1] > span[1]

    def add(self, span: Span) -> None:
        place = bisect_left(self.starts, span[1])
        self.starts.insert(place, span[1])
        self.ends.insert(place, span[2])


def find_spans(texts: list[str], judge: tuple[tuple, float]) -> list[list[Span]]:
    """All spans of each text, by kind in the order of ``KINDS`` and then by place."""
    model, threshold = judge
    found = [fixed_spans(text) for text in texts]
    proposed = []
    for i, text in enumerate(texts):
        fixed = Taken(found[i])
        proposed += [(i, span) for span in candidates(text) if not fixed.overlaps(span)]
    if proposed:
        chances = probability(np.array([features(texts[i], span) for i, span in proposed], float), model)
        taken: dict[int, Taken] = {}
        chosen: dict[int, list[Span]] = {}
        for place in np.argsort(-chances, kind="stable"):
            if chances[place] <= threshold:
                break
            i, span = proposed[place]
            if not taken.setdefault(i, Taken()).overlaps(span):
                taken[i].add(span)
                chosen.setdefault(i, []).append(span)
        for i, spans in chosen.items():
            found[i] = found[i] + sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
    return found


def personal_spans(text: Column | str) -> Column:
    """Array of ``(kind, start, end)``; null texts have none."""
    judge = train_judge()

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(find_spans(texts.fillna("").tolist(), judge), dtype=object)

    return spans(text)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redacted(text: Column | str) -> Column:
    """The text without its personal data; null stays null."""
    judge = train_judge()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        found = find_spans(texts.fillna("").tolist(), judge)
        return pd.Series([None if text is None else redact(text, spans) for text, spans in zip(texts, found)],
                         dtype=object)

    return clean(text)
