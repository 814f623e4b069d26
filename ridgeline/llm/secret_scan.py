"""Finding secrets in texts: known formats, and strings that look random.

Known formats are matched by pattern. Secrets without one are told from ordinary identifiers
by Markov models over characters: one learnt from secrets of known format, one from all other
text, both counted over every document, and one from names as programs and files bear them, put
together from common parts. A string is reported when it is likelier, per character, under the
first model than under a blend of the other two. The least ratio is set on names and random
strings that the models have not seen.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
KEY_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
# Common parts of names in programs, settings and file systems.
NAME_PARTS = """abstract account action address admin api app archive array async auth backup base bean bin body buffer build bundle
    cache call certificate channel class client cluster code column command commit common config connection console container content
    context controller cookie core count create current data database date debug default delete deploy device directory disk document
    domain driver element email enable encoding engine entity entry environment error event example exception export factory feature
    field file filter flag folder form format frame function gateway get global group handler hash header height history home host html
    http https id image import index info input install instance interface internal item java job json kernel key label language layer
    layout length level lib library limit line link linux list listener load local lock log login main manager map master max media
    memory message method migration min mobile mode model module monitor mount name network node""".split()
SPANS = "array<struct<start: int, kind: int, end: int>>"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
SYMBOL = np.full(256, len(ALPHABET), np.int64)
SYMBOL[list(ALPHABET.encode())] = np.arange(len(ALPHABET))
SIZE = len(ALPHABET) + 1


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the secrets of known format. Patterns match from the left
    without overlap, and matches that are too short are dropped afterwards."""
    found = []
    low = text.lower()
    if any(name in low for name in KEY_NAMES) or "ſ" in low or not text.isascii():
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def transitions(strings: list[str]) -> np.ndarray:
    """How often each character follows another in ``strings``."""
    codes = SYMBOL[np.frombuffer("\n".join(strings).encode("latin-1", "replace"), np.uint8)]
    pairs = codes[:-1] * SIZE + codes[1:]
    return np.bincount(pairs[(codes[:-1] < SIZE - 1) & (codes[1:] < SIZE - 1)], minlength=SIZE * SIZE)


def ordinary_names(n: int, rng: random.Random) -> list[str]:
    """Names of variables, settings, classes, files and backups, put together from ``NAME_PARTS``."""
    def name() -> str:
        parts = rng.choices(NAME_PARTS, k=rng.randint(2, 5))
        number, day = str(rng.randrange(1000)), f"20{rng.randrange(10, 30)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}"
        return rng.choice([
            "_".join(parts), "_".join(parts).upper(), "-".join(parts), "/" + "/".join(parts), parts[0] + "".join(p.title() for p in parts[1:]),
            "".join(p.title() for p in parts), "_".join([*parts, number]), "-".join([*parts, day]), "/".join([*parts, day.replace("-", "/")]),
            "_".join([*parts, day.replace("-", ""), number]), "".join(p.title() for p in parts) + "=" + number])
    return [name() for _ in range(n)]


@dataclass
class StringModel:
    """Log-likelihood ratios of all transitions, random over ordinary, and the least mean ratio of
    a string to report."""

    ratios: np.ndarray
    least: float

    def mean_ratio(self, word: str) -> float:
        codes = SYMBOL[np.frombuffer(word.encode(), np.uint8)]
        return float(self.ratios[codes[:-1], codes[1:]].mean())

    def is_random(self, word: str) -> bool:
        return len(set(word)) >= 8 and not UUID.fullmatch(word) and self.mean_ratio(word) >= self.least


def fit_strings(secrets: np.ndarray, ordinary: np.ndarray, seed: int = 1) -> StringModel:
    """Fit on counted transitions of secrets and of ordinary text.

    ``least`` is where as many new names are reported as new random strings of 20 characters
    are missed, both drawn for this purpose.
    """
    rng = random.Random(seed)
    chances = []
    for counts, start in ((secrets, 0.5), (ordinary, 0.5), (transitions(ordinary_names(20_000, rng)), 0.5)):
        table = counts.reshape(SIZE, SIZE) + start
        chances.append(table / table.sum(1, keepdims=True))
    model = StringModel(np.log(chances[0]) - np.log((chances[1] + chances[2]) / 2), 0.0)
    names = sorted(model.mean_ratio(name) for name in ordinary_names(4000, rng) if len(name) >= 16)
    keys = sorted(model.mean_ratio("".join(rng.choices(ALPHABET[:62], k=20))) for _ in range(len(names)))
    model.least = next((low for low, high in zip(keys, reversed(names)) if low >= high), keys[-1])
    return model


def count_samples(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Transitions in known secrets, and in all other words and identifiers, of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(SIZE * SIZE, np.int64), np.zeros(SIZE * SIZE, np.int64)]
        for batch in batches:
            for value in batch.column(0):
                value = value.as_py() or ""
                spans = known_spans(value)
                rest, at = [], 0
                for start, _, end in sorted(spans):
                    rest.append(value[at:start])
                    at = max(at, end)
                secrets = [ASSIGN.match(value, s)[2] if kind == 0 else value[s:e] for s, kind, e in spans]
                if secrets:
                    totals[0] += transitions(secrets)
                totals[1] += transitions([*rest, value[at:]])
        pairs = [np.flatnonzero(t) for t in totals]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat([0, 1], [len(p) for p in pairs]), pa.int32()), pa.array(np.concatenate(pairs), pa.int32()),
            pa.array(np.concatenate([t[p] for t, p in zip(totals, pairs)]), pa.int64())], ["label", "pair", "n"])

    counts = np.zeros((2, SIZE * SIZE), np.int64)
    for row in docs.select(text).mapInArrow(count, "label int, pair int, n bigint").groupBy("label", "pair").agg(F.sum("n").alias("n")).collect():
        counts[row.label, row.pair] = row.n
    return counts[0], counts[1]


def secret_spans(text: Column | str, model: StringModel) -> Column:
    """All secrets of a text as an array of ``start, kind, end``, by start and kind.

    ``kind`` numbers ``KINDS``; positions count characters, ``end`` exclusive. Strings of 16 or
    more characters count as random when they hold at least eight different characters and
    ``model`` says so. Of a string that touches a known secret, the parts outside it are judged.
    Null and empty texts have none.
    """
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            value = value.as_py() or ""
            spans = known_spans(value)
            free, at = [], 0
            for start, _, end in sorted(spans):
                free.append((at, start))
                at = max(at, end)
            for start, end in [*free, (at, len(value))]:
                spans += [(m.start(), 3, m.end()) for m in CANDIDATE.finditer(value, start, max(start, end)) if model.is_random(m[0])]
            out.append([{"start": s, "kind": k, "end": e} for s, k, e in sorted(spans)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(find, SPANS).asNondeterministic()(text)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``, with models fitted on the same texts."""
    model = fit_strings(*count_samples(docs, text))
    return docs.select(F.col(doc_id).alias("doc_id"), secret_spans(F.col(text), model).alias("spans"))
