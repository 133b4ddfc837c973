"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the standard forms. A semi-Markov conditional random field
(CRF) adds others, such as phone numbers without a country code: it scores whole
candidate spans by their form and chooses boundaries and kinds together.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import documents, in_parts, map_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

#: A span of the CRF has at most so many blank-separated parts and characters.
LONGEST_PARTS, LONGEST_CHARACTERS = 5, 80


def luhn(digits: str) -> bool:
    """Whether the digits pass the check-sum of card numbers."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _small(part: str) -> bool:
    return len(number := part.lstrip("0")) <= 3 and int(number or 0) <= 255


# Where a match can only begin at the start of a run of its first characters, a
# look-behind saves trying every later one; _matches handles what follows a match.
_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"(?<![A-Za-z0-9._%+-])", "@", lambda s: True),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", r"(?<![0-9])", ".", lambda s: all(map(_small, s.split(".")))),
    "card": (r"[0-9](?:[ -]?[0-9])+", "", "", lambda s: 12 <= len(d := _digits(s)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "", "+", lambda s: 9 <= len(_digits(s)) <= 15),
}
_COMPILED = {kind: (re.compile(pattern), re.compile(ahead + pattern), need, valid) for kind, (pattern, ahead, need, valid) in _PATTERNS.items()}
_HINT = re.compile(r"[0-9@]")


def _matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches that do not overlap, in time that grows with the text's length only."""
    here, later, need, valid = _COMPILED[kind]
    if need not in text:
        return
    at = 0
    while found := here.match(text, at) or later.search(text, at):
        at = found.end()
        if valid(found[0]):
            yield found.span()


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then by kind."""
    if not _HINT.search(text):
        return []
    found = [(start, order, end) for order, kind in enumerate(KINDS) for start, end in _matches(kind, text)]
    return [(start, end, KINDS[order]) for start, order, end in sorted(found)]


_PART = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
_GROUP = re.compile(r"[0-9]+")
_EDGE = "\"'<>[]{},;:.!?*%&$#|=/\\-_"


def _islands(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring parts that hold a digit or an at sign: nothing else can be personal data here."""
    run: list[tuple[int, int]] = []
    for part in _PART.finditer(text):
        if run and text[run[-1][1] : part.start()] != " ":
            yield run
            run = []
        run.append(part.span())
    if run:
        yield run


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation at its edges, and without a bracket whose partner is outside."""
    while start < end and (text[start] in _EDGE + ")" or text[start] == "(" and ")" not in text[start:end]):
        start += 1
    while start < end and (text[end - 1] in _EDGE + "(" or text[end - 1] == ")" and "(" not in text[start:end]):
        end -= 1
    return start, end


def _features(span: str) -> list[str]:
    """The form of a whole span."""
    groups = _GROUP.findall(span)
    digits = "".join(groups)
    form = re.sub(r"[A-Za-z]+", "a", _GROUP.sub("9", span))
    name, at, domain = span.partition("@")
    return [
        "any", f"digits {min(len(digits), 20)}", f"groups {' '.join(str(min(len(g), 9)) for g in groups[:6])}", f"form {form[:24]}",
        f"letters {bool(re.search('[^0-9 ().+-]', span))}", f"address {bool(name and at and '.' in domain and ' ' not in span)}",
        f"octets {len(groups) == 4 and all(map(_small, groups))} {form == '9.9.9.9'}",
        f"card {12 <= len(digits) <= 19 and luhn(digits)}", f"plus {span[:1] == '+'}",
    ]


class SpanModel:
    """Weights of span forms for each kind, and exact inference over all ways to cut an island."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def candidates(self, text: str, island: list[tuple[int, int]]) -> list[tuple[int, int, str, tuple[int, int], list[str]]]:
        """Segments as first part, part after the last, kind ("" for other text), characters and features."""
        found = []
        for first in range(len(island)):
            found.append((first, first + 1, "", island[first], []))
            for after in range(first + 1, min(first + LONGEST_PARTS, len(island)) + 1):
                start, end = island[first][0], island[after - 1][1]
                if end - start > LONGEST_CHARACTERS:
                    break
                start, end = _trimmed(text, start, end)
                if end - start > 5:
                    features = _features(text[start:end])
                    found += [(first, after, kind, (start, end), features) for kind in KINDS]
        return found

    def score(self, kind: str, features: list[str]) -> float:
        return sum(self.weights.get((kind, feature), 0.0) for feature in features)

    def decode(self, text: str, island: list[tuple[int, int]]) -> list[Span]:
        """The best segmentation, by dynamic programming over the parts."""
        best: list[tuple[float, tuple | None]] = [(0.0, None)] + [(-math.inf, None)] * len(island)
        for segment in self.candidates(text, island):
            value = best[segment[0]][0] + self.score(segment[2], segment[4])
            if value > best[segment[1]][0]:
                best[segment[1]] = (value, segment)
        spans, at = [], len(island)
        while at:
            first, _, kind, (start, end), _ = best[at][1]
            if kind:
                spans.append((start, end, kind))
            at = first
        return spans[::-1]

    def learn(self, text: str, island: list[tuple[int, int]], truth: set[Span], rate: float) -> None:
        """One step up the likelihood of the true spans, by forward and backward sums over all segmentations."""
        segments = self.candidates(text, island)
        worth = [self.score(kind, features) for _, _, kind, _, features in segments]
        ahead, back = [0.0] + [-math.inf] * len(island), [-math.inf] * len(island) + [0.0]
        for (first, after, *_), value in zip(segments, worth):
            ahead[after] = _log_add(ahead[after], ahead[first] + value)
        for (first, after, *_), value in zip(reversed(segments), reversed(worth)):
            back[first] = _log_add(back[first], value + back[after])
        for (first, after, kind, span, features), value in zip(segments, worth):
            change = rate * (((*span, kind) in truth) - math.exp(ahead[first] + value + back[after] - ahead[-1])) if kind else 0
            if abs(change) > 1e-6:
                for feature in features:
                    self.weights[kind, feature] += change


def _log_add(a: float, b: float) -> float:
    low, high = min(a, b), max(a, b)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


def _examples(count: int, seed: int) -> Iterator[tuple[str, set[Span]]]:
    """Made-up lines with personal data in many notations, and with numbers that are none."""
    chance = random.Random(seed)
    number = lambda n: "".join(chance.choice("0123456789") for _ in range(n))
    word = lambda: "".join(chance.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(chance.randint(2, 9)))

    def card() -> str:
        digits = number(15)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        return chance.choice(["", " ", "-"]).join(digits[k : k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        area, office, line = number(3), number(3), number(4)
        return chance.choice([f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"+{number(1)} ({area}) {office}-{line}", f"+{number(2)} {area} {office} {line}"])

    makers = {
        "email": lambda: f"{word()}{chance.choice(['', '.', '_'])}{number(chance.randint(0, 3))}@{word()}.{chance.choice(['com', 'org', 'example.com'])}",
        "ip": lambda: ".".join(str(chance.randint(0, 255)) for _ in range(4)), "card": card, "phone": phone,
    }
    others = [
        lambda: number(chance.randint(1, 18)), lambda: f"{number(4)}-{number(2)}-{number(2)}", lambda: f"{number(2)}:{number(2)}:{number(2)}", lambda: f"{number(1)}.{number(1)}.{number(2)}",
        lambda: f"${number(3)},{number(3)}.{number(2)}", lambda: f"@{word()}", lambda: f"{word()}{number(3)}{word()}", lambda: f"{number(3)} {number(4)}", lambda: f"{number(4)}-{number(4)}",
        lambda: f"key={number(3)}{word()}{number(5)}", lambda: f"{number(5)} {number(5)}", lambda: " ".join(number(chance.randint(1, 3)) for _ in range(chance.randint(2, 7))),
    ]
    for _ in range(count):
        text, truth = word(), set()
        for _ in range(chance.randint(1, 3)):
            text += " " if chance.random() < 0.5 else f" {word()} "
            if chance.random() < 0.5:
                kind = chance.choice(KINDS)
                made = makers[kind]()
                truth.add((len(text), len(text) + len(made), kind))
            else:
                made = chance.choice(others)()
            text += made + chance.choice(["", "", ",", "."])
        yield text, truth


@lru_cache(maxsize=1)
def trained_model(examples: int = 1500, seed: int = 1) -> SpanModel:
    """The CRF, fitted to generated examples. It is the same on every run."""
    model = SpanModel()
    for number, (text, truth) in enumerate(_examples(examples, seed)):
        for island in _islands(text):
            model.learn(text, island, truth, 0.5 / (1 + number / 500))
    return model


def all_spans(text: str, model: SpanModel, known: list[Span]) -> list[Span]:
    """The ``known`` spans, and the model's where they overlap none of them."""
    if not _HINT.search(text):
        return known
    covered: list[tuple[int, int]] = []
    for start, end, _ in sorted(known):
        if covered and start < covered[-1][1]:
            start, end = covered[-1][0], max(end, covered.pop()[1])
        covered.append((start, end))
    added = []
    for island in _islands(text):
        for start, end, kind in model.decode(text, island):
            after = bisect_right(covered, start, key=lambda span: span[1])
            if after == len(covered) or covered[after][0] >= end:
                added.append((start, end, kind))
    return sorted(known + added, key=lambda span: (span[0], KINDS.index(span[2])))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def private_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every whole text: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    The counts and the SHA-256 (of the written-out spans) are those of the fixed
    patterns; ``spans`` also has what the CRF adds, as ``kind:start:end`` in code
    points. Null and empty texts have none. Each row is judged alone.
    """
    model = trained_model()
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, digests, spans = [], [], []
        for value in batch.column(1):
            text = value.as_py()
            base = pattern_spans(text)
            counts.append([sum(span[2] == kind for span in base) for kind in KINDS])
            digests.append(hashlib.sha256(written(base).encode()).hexdigest())
            spans.append(written(all_spans(text, model, base)))
        columns = [pa.array([row[k] for row in counts], pa.int64()) for k in range(len(KINDS))]
        return pa.record_batch([batch.column(0), *columns, pa.array(digests, pa.string()), pa.array(spans, pa.string())], [*names])

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, {', '.join(f'n_{kind} long' for kind in KINDS)}, base_sha256 string, spans string"
    return map_batches(rows, over, schema)


def redacted(text: str | None, model: SpanModel) -> str | None:
    """The text with each span of personal data replaced by its kind in brackets. Overlapping spans become one."""
    if not text:
        return text
    parts, at = [], 0
    for start, end, kind in all_spans(text, model, pattern_spans(text)):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in the texts replaced; all other columns and nulls stay as they are."""
    model = trained_model()
    place = docs.columns.index(text_column)

    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([redacted(text.as_py(), model) for text in batch.column(place)], batch.column(place).type)
        return batch.set_column(place, batch.schema.field(place), texts)

    return map_batches(docs, in_parts(over), docs.schema)


def private_spans_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return private_spans(documents(spark, tables_dir))
