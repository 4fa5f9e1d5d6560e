"""Finding the licence of every file from its own notice or from the nearest licence file above it.

Passages are compared with licence templates by the cosine of sparse TF-IDF vectors. Words are weighted by how rare they are in
the scanned files. A passage can only reach the threshold if it has one of a template's heaviest words, so texts without any of
them are passed over unsplit. Passages that could reach it if their other words were in every file are scored with those words'
real weights, joined from the table of file counts. Close relatives are told apart by the words in which they differ: versions and terms such as
"Affero" or "ShareAlike". A file without a notice takes the licence of the closest ancestor directory that has a licence file.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.config import materialize
from staylake.llm.license_templates import TAG, common_templates

LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying"
UNKNOWN = "unknown"
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
# Where sentences end: at a stop, or at a line without words, such as a bare comment mark.
_SENTENCE_END = re.compile(r"[.;:!?](?=\s|$)|\n\W*?\n")
# An identifier tag, whose expression may go on behind the next line's comment mark.
_GAP = r"(?:[ \t]|\r?\n[ \t]*(?:#|//|\*)[ \t]*)+"
_TAGGED = re.compile(rf"(?i){TAG}:[ \t]*\(?([\w.+-]+(?:{_GAP}(?:and|or|with){_GAP}[\w.+-]+)*)")
_OPERATOR = re.compile(rf"(?i){_GAP}(and|or|with){_GAP}")
# What tells relatives apart: a passage and its template must agree in these.
_DISTINCTIVE = re.compile(r"affero|lesser|sharealike|noncommercial|noderivatives|endorse|\b\d-clause|\bby(?:-n[cd]|-sa)+|(?<![\w.-])v?[1-9](?:\.\d)?(?![\w.-])")


def _normal(text: str) -> str:
    return text.lower().replace("licence", "license")


def _words(text: str) -> Counter:
    return Counter(_WORD.findall(_normal(text)))


def _distinctive(words) -> set[str]:
    """Version 3, v3 and 3.0 are the same."""
    return {re.sub(r"^v(?=\d)|\.0$", "", found) for found in _DISTINCTIVE.findall(" ".join(words))}


def _unit(words: Counter, weight) -> dict[str, float]:
    values = {w: n * weight(w) for w, n in words.items()}
    norm = math.sqrt(sum(v * v for v in values.values())) or 1.0
    return {w: v / norm for w, v in values.items()}


class TemplateIndex:
    """Template vectors by word, with the words of which any match must have at least one."""

    def __init__(self, templates: dict[str, list[str]], files_with: dict[str, int], n_files: int, threshold: float):
        self.weight = lambda w: math.log((1 + n_files) / (1 + files_with.get(w, 0))) + 1
        self.names, self.marks, self.by_word, self.lengths = [], [], {}, {}  # lengths: for each needed word, of the templates that need it
        for name, texts in templates.items():
            for text in texts:
                words = _words(text)
                vector = _unit(words, self.weight)
                rest = 1.0
                for word, value in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
                    if rest < threshold * threshold:  # the words left cannot reach the threshold by themselves
                        break
                    self.lengths.setdefault(word, set()).add(words.total())
                    rest -= value * value
                for word, value in vector.items():
                    self.by_word.setdefault(word, []).append((len(self.names), value))
                self.names.append(name)
                self.marks.append(_distinctive(words))
        self.needed = re.compile("|".join(sorted(map(re.escape, self.lengths), key=len, reverse=True)))

    def best(self, words: Counter) -> tuple[float, str | None, float, dict[str, int]]:
        """The closest template's dot product with a passage and its name, the passage's squared length, and its words without a weight yet."""
        scores: Counter = Counter()
        square, others = 0.0, {}
        for word, n in words.items():
            if word not in self.by_word:
                others[word] = n
                continue
            value = n * self.weight(word)
            square += value * value
            for at, other in self.by_word[word]:
                scores[at] += value * other
        if not scores:
            return 0.0, None, square, others
        marks = _distinctive(words)
        at = max((i for i in scores if self.marks[i] == marks), key=lambda i: (scores[i], -i), default=None)
        return (0.0, None, square, others) if at is None else (scores[at], self.names[at], square, others)

    def tagged(self, text: str, threshold: float) -> str | None:
        """The licences of a text's first identifier tag; an identifier like no template's stays as it is written."""
        tag = _TAGGED.search(text)
        if tag is None:
            return None
        parts = _OPERATOR.split(tag[1])
        for at in range(0, len(parts), 2):
            dot, name, square, others = self.best(Counter([TAG, parts[at].lower()]))
            if name and not others and dot >= threshold * math.sqrt(square):
                parts[at] = name
        return " ".join(part.upper() if at % 2 else part for at, part in enumerate(parts))


def _count_files(batches):
    """In how many texts each word occurs, added up within a task as far as memory allows."""
    found: Counter = Counter()
    rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})
    for batch in batches:
        for text in batch.column("text").to_pylist():
            found.update(set(_WORD.findall(_normal(text or ""))))
            if len(found) > 500_000:
                yield rows()
                found.clear()
    yield rows()


def _passages(text: str, index: TemplateIndex) -> list[Counter]:
    """The words of every sentence, line, paragraph and run of lines that has a needed word.

    Runs are about as long as a template that needs the word, so a notice wrapped over comment lines is compared without the code
    around it. Lines without words, such as bare comment marks, separate paragraphs.
    """
    lines = [_WORD.findall(line) for line in text.split("\n")]
    before = [0, *accumulate(map(len, lines))]
    ranges = set()
    for at, words in enumerate(lines):
        lengths = set().union(*(index.lengths[w] for w in words if w in index.lengths))
        if not lengths:
            continue
        ranges.add((at, at + 1))
        for length in lengths:
            start = at
            while start >= 0 and before[at] - before[start] < length:
                if lines[start]:
                    end = bisect_left(before, before[start] + length, start + 1)
                    ranges.update((start, e) for e in (end - 1, end) if at < e <= len(lines))
                start -= 1
    start = 0
    for at, words in enumerate([*lines, []]):
        if not words:
            if any(w in index.lengths for line in lines[start:at] for w in line):
                ranges.add((start, at))
            start = at + 1
    sentences = (_WORD.findall(sentence) for sentence in _SENTENCE_END.split(text))
    return [Counter(chain.from_iterable(lines[i:j])) for i, j in ranges] + [Counter(s) for s in sentences if any(w in index.lengths for w in s)]


_CANDIDATES = "array<struct<license:string,dot:double,square:double,words:array<struct<word:string,n:long>>>>"


def _matcher(templates, files_with, n_files, threshold):
    def match(batches):
        index = TemplateIndex(templates, files_with, n_files, threshold)
        kind = pa.list_(pa.struct([("license", pa.string()), ("dot", pa.float64()), ("square", pa.float64()),
                                   ("words", pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())])))]))
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                candidates = []
                if text and (tag := index.tagged(text, threshold)):
                    candidates.append({"license": tag, "dot": 1.0, "square": 1.0, "words": []})
                elif text and index.needed.search(plain := _normal(text)):
                    for passage in _passages(plain, index):
                        dot, name, square, others = index.best(passage)
                        # A word weighs least, 1, if every file has it.
                        if name and dot >= threshold * math.sqrt(square + sum(n * n for n in others.values())):
                            candidates.append({"license": name, "dot": dot, "square": square, "words": [{"word": w, "n": n} for w, n in others.items()]})
                found.append(candidates)
            kept = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(kept | {"candidates": pa.array(found, kind)})

    return match


def _notices(files: DataFrame, templates: dict[str, list[str]], threshold: float) -> DataFrame:
    """license and score of every file by its own passages alone, with the file's other columns."""
    kept = [c for c in files.columns if c != "text"]
    schema = ", ".join(f"{c} {kind}" for c, kind in files.dtypes if c != "text")
    vocabulary = sorted({w for texts in templates.values() for t in texts for w in _words(t)})
    counts = materialize(files.select("text").mapInArrow(_count_files, "word string, n long").groupBy("word").agg(F.sum("n").alias("files")))
    known = {r["word"]: r["files"] for r in counts.filter(F.col("word").isin(vocabulary)).collect()}
    n_files = files.count()
    matched = materialize(files.mapInArrow(_matcher(templates, known, n_files, threshold), f"{schema}, candidates {_CANDIDATES}")
                          .withColumn("file", F.monotonically_increasing_id()))
    passages = matched.select("file", F.posexplode("candidates").alias("at", "x")).select("file", "at", "x.*")
    weight = F.log((1 + n_files) / (1 + F.col("files"))) + 1
    others = (passages.select("file", "at", F.explode("words").alias("x")).select("file", "at", "x.*").join(counts, "word")
              .groupBy("file", "at").agg(F.sum(F.pow(F.col("n") * weight, F.lit(2))).alias("rest")))
    score = F.col("dot") / F.sqrt(F.col("square") + F.coalesce("rest", F.lit(0.0)))
    best = (passages.drop("words").join(others, ["file", "at"], "left").select("file", "license", score.alias("score"))
            .filter(F.col("score") >= threshold).groupBy("file").agg(F.max(F.struct("score", "license")).alias("best")))
    return matched.drop("candidates").join(best, "file", "left").select(*kept, "best.license", "best.score")


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """One row per file of (path, text): path, license, score and ``found_in``, the file whose notice decides. A ``file_id`` is kept.

    Notices are identifier tags, sentences, lines, paragraphs or runs of lines, wherever they stand; a tag goes first, and may name several
    licences. Paths use ``/``. A file without a notice of its own inherits from the nearest licence file above it; if that folder has several,
    any of them may be chosen ("A OR B"). A licence file like no template is "unknown" with score 0, and so is what inherits from it. License, score and
    found_in are null if no licence file lies above. A null text has no notice; rows with a null path are dropped; repeated paths keep their rows.
    Versions are told apart, but not "only" from "or later".
    """
    templates = templates or common_templates()
    rows = files.filter("path is not null").select([c for c in ("file_id", "path", "text") if c in files.columns])
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    is_license = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)
    strange = is_license & F.col("license").isNull()
    own = materialize(_notices(rows, templates, threshold).withColumns({
        "score": F.when(strange, 0.0).otherwise(F.col("score")), "license": F.when(strange, UNKNOWN).otherwise(F.col("license"))}))

    # Few distinct licences stand in one folder, however many files name them.
    folders = (own.filter(is_license).groupBy(folder.alias("folder"), "license").agg(F.max("score").alias("score"), F.min("path").alias("path"))
               .groupBy("folder").agg(F.array_join(F.array_sort(F.collect_set("license")), " OR ").alias("license"),
                                      F.min("score").alias("score"), F.min("path").alias("path")))
    folders = folders.select("folder", F.struct("license", "score", "path").alias("held"))
    parts = F.split(folder, "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    orphans = own.filter("license is null").select("path").distinct()
    inherited = (orphans.select("path", F.explode(F.array_distinct(ancestors)).alias("folder")).join(folders, "folder")
                 .groupBy("path").agg(F.max(F.struct(F.length("folder").alias("depth"), "held")).alias("nearest"))
                 .select("path", F.col("nearest.held").alias("held")))
    return own.join(inherited, "path", "left").select(
        *[own[c] for c in rows.columns if c == "file_id"], "path", F.coalesce("license", "held.license").alias("license"),
        F.coalesce("score", "held.score").alias("score"), F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("held.path")).alias("found_in"))
