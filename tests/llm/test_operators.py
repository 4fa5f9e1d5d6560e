"""Every corpus operator against a plain restatement, on texts with copies, repeats and odd rows."""

from __future__ import annotations

import math
import os
import random
import textwrap
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staylake.llm.exact_dedup import exact_duplicates
from staylake.llm.language_id import identify_languages, train_language_models
from staylake.llm.license_scan import scan_licenses
from staylake.llm.license_templates import NOTICES, TITLES
from staylake.llm.line_dedup import patience_blocks, remove_shared_blocks
from staylake.llm.near_dedup import near_duplicates
from staylake.llm.packing import pack_documents, packing_plan
from staylake.llm.quality_rules import quality_rules
from staylake.llm.repeated_bytes import remove_repeated_bytes
from staylake.llm.source_mixing import mix_sources
from staylake.llm.text import word_count
from tests.llm import brute

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def by_id(df, *columns):
    rows = df.collect()
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_quality_measures(docs, texts):
    found = by_id(quality_rules(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert found == {d: brute.measures(t) for d, t in texts.items()}


def test_quality_limits_follow_the_group(spark):
    plain, marked = "word " * 0 + " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}###" for i in range(60))
    rows = [(i, plain, "xx", "prose") for i in range(300)] + [(300, marked, "xx", "prose")] + [(400 + i, marked, "xx", "code") for i in range(300)]
    kept = by_id(quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), "kept")
    assert kept[0] == (True,) and kept[300] == (False,) and kept[400] == (True,)


def test_repetition_is_judged_by_what_a_source_usually_repeats(spark):
    """Texts made up for the test: a clean source, and one that repeats a quarter of its words."""
    text = lambda i, n: [" ".join(f"{i}w{j}x{k}" for k in range(12)) for j in range(n)]
    repetitive = lambda i: "\n".join([*(lines := text(i, 25)), *(f"again {x}" for x in lines[:4])])
    doubled = lambda i: "\n".join(x for line in text(i, 4) for x in [line[:30]] * 2 + [line[30:] + f" {line[::-1]} of its own"] * 1)
    rows = [(i, "\n".join(text(i, 25)), "xx", "clean") for i in range(300)] + [(500 + i, repetitive(i), "xx", "chorus") for i in range(300)]
    rows += [(300, repetitive(300), "xx", "clean"), (301, doubled(301), "xx", "clean"), (302, "\n".join([*text(302, 9), *text(302, 1)]), "xx", "clean")]
    found = by_id(quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), "base_failed", "kept", "broken_rules")
    assert all(found[i][1] for i in [*range(300), 302, *range(500, 800)])
    assert found[300] == (False, False, ["repeat_share"]) and found[301] == (False, False, ["dup_line_share"])


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, texts, width):
    found = by_id(near_duplicates(docs, width, 80), "n_shingles", "component_id")
    assert found == brute.near_groups(texts, width, 80)


@pytest.mark.parametrize("n_words, edited", [(100, 2), (8000, 160)])
def test_near_duplicates_follow_a_chain_of_versions(spark, n_words, edited):
    """Each version resembles the next ones only, so most links lie outside the bands' central texts."""
    version = lambda v: " ".join(f"new{i}" if i < v * edited else f"old{i}" for i in range(n_words))
    texts = {v: version(v) for v in range(0, 40) if v != 20} | {100: version(0), 101: "apart"}
    texts[20] = " ".join(f"other{i}" for i in range(30))
    found = by_id(near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2, 80), "n_shingles", "component_id")
    assert found == brute.near_groups(texts, 2, 80)


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_exact_duplicates_even_if_fingerprints_collide(docs, texts, hash_bits):
    found = by_id(exact_duplicates(docs, hash_bits), "keep_id", "group_size", "kept", "text_sha256")
    assert found == brute.exact_groups(texts)


def test_repeated_bytes(docs, texts):
    found = by_id(remove_repeated_bytes(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert found == brute.without_repeats(texts)


def test_mixing_meets_targets(docs, texts):
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), "rank", "copies")
    rows = mix_sources(sized).collect()
    sources = {r["doc_id"]: r["source"] for r in docs.select("doc_id", "source").collect()}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(brute.words(texts[r["doc_id"]])) and r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[sources[r["doc_id"]]] += r["taken"]
        target[sources[r["doc_id"]]] = r["target"]
    assert len(rows) == len(texts) and sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(taken[s] == pytest.approx(target[s], abs=10) for s in target)
    assert sorted(rows) == sorted(mix_sources(sized.repartition(3)).collect())


def test_mixing_respects_prior_rates_and_limits(spark):
    rows = [(i, "a", 10, 1.0 if i % 2 else 4.0) for i in range(100)]
    targets = spark.createDataFrame([("a", 1000, 2000.0)], "source string, source_size long, target double")
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long, prior double"), targets)
    assert mixed.agg(F.sum("taken")).first()[0] == 2000
    assert {round(r["rate"], 6) for r in mixed.select("rate").distinct().collect()} == {3.0, 1.0}


def test_mixing_changes_as_few_documents_as_possible(spark):
    """Rates are an exponential tilt by size: the same exponent per token for every document of a source below the limit."""
    rows = [(i, source, size) for i, (source, size) in enumerate((s, n) for s in ("less", "more") for n in [0, 1, 5, 5, 40, 300, 1000, 20_000] * 20)]
    total = 20 * 21_351
    targets = spark.createDataFrame([("less", total, 0.6 * total), ("more", total, 1.7 * total)], "source string, source_size long, target double")
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), targets).collect()
    for share in (0.6, 1.7):
        own = [r for r in mixed if r["target"] == pytest.approx(share * total)]
        tilts = [math.log(r["rate"]) / r["size"] for r in own if r["size"] and r["rate"] < 2.999]
        assert len(own) == 160 and max(tilts) == pytest.approx(min(tilts), rel=1e-6) and (max(tilts) > 0) == (share > 1)
        assert sum(r["rate"] * r["size"] for r in own) == pytest.approx(share * total)
        assert sum(r["taken"] for r in own) == pytest.approx(share * total, abs=2)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "ro", "ti", "men"], "bb": ["sch", "ung", "er", "ein"]}
    prose = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(40))
    labelled = spark.createDataFrame([(i, prose(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)] + [(900, None, "aa"), (901, "kati", None)],
                                     "doc_id long, text string, lang string")
    odd = {1000: None, 1001: "", 1002: "12\u00b2 \u00bd %", 1003: " ".join("".join(rng.choice("qxzvwjy") for _ in range(7)) for _ in range(80))}
    new = spark.createDataFrame([(i, prose(lang)) for i, lang in enumerate(["aa", "bb"] * 20)] + list(odd.items()), "doc_id long, text string")
    found = by_id(identify_languages(new, train_language_models(labelled)), "lang_pred", "rejected", "score")
    assert all(found[i][:2] == (["aa", "bb"][i % 2], False) for i in range(40))
    assert all(found[i] == ("und", True, 0.0) for i in (1000, 1001, 1002)) and found[1003][1]
    assert all(0 <= score <= 1 for _, _, score in found.values())


def test_languages_with_few_or_no_labelled_texts(spark, no_docs):
    schema = "doc_id long, text string, lang string"
    rare = spark.createDataFrame([(i, "karoti menka roka", "aa") for i in range(40)] + [(100, "schung ereinsch", "bb")], schema)
    found = by_id(identify_languages(rare, train_language_models(rare)), "lang_pred")
    assert found[100] == ("bb",) and found[0] == ("aa",)
    for labelled in (no_docs, spark.createDataFrame([(1, "kati", None), (2, None, "aa")], schema), spark.createDataFrame([(1, "12", "aa")], schema)):
        model = train_language_models(labelled)
        texts = spark.createDataFrame([(1, "kati"), (2, "12\u00b2"), (3, None)], "doc_id long, text string")
        assert by_id(identify_languages(texts, model), "lang_pred", "rejected") == {1: ("und", False), 2: ("und", True), 3: ("und", True)}
        assert identify_languages(no_docs, model).count() == 0


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t in texts.items()}
    places, pieces = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, RANKS, 256).collect():
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(ids)
    for d, found in pieces.items():
        found.sort()
        assert [p for p, _, _ in found] == list(range(len(found))) and sum(n for _, _, n in found) == len(ids[d])
        assert all(n == 256 for _, _, n in found[1:])
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 256
    assert len(places) <= 1.02 * sum(map(len, ids.values())) / 256 + 1


def test_packing_plan_of_extreme_lengths():
    for histogram in ({}, {10: 5}, {1: 1000}, {7: 3, 1: 2}, {6: 100, 4: 100, 3: 7}):
        plan, n = packing_plan(histogram, 10)
        assert n >= -(-sum(k * v for k, v in histogram.items()) // 10) and (n > 0) == bool(histogram)


def test_patience_blocks():
    assert patience_blocks([1, 2, 3, 4, 9], [7, 2, 3, 4, 8]) == [(1, 1, 3)]
    assert patience_blocks([1, 1, 2], [1, 1, 3]) == []
    assert patience_blocks([1, 2, 3, 4], [3, 4, 1, 2]) in ([(0, 2, 2)], [(2, 0, 2)])


def test_shared_lines_go_from_the_later_document(spark, docs, texts):
    shared = "a line of some length that two documents share\nand the next line, which they share as well"
    rows = [(1, f"first\n{shared}\nend"), (2, f"other start\n{shared}\nanother end"), (3, None), (4, "first")]
    found = by_id(remove_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string")), "text", "n_removed_lines")
    assert found == {1: (rows[0][1], 0), 2: ("other start\nanother end", 2), 3: (None, 0), 4: ("first", 0)}
    everything = by_id(remove_shared_blocks(docs), "text", "n_removed_lines")
    assert set(everything) == set(texts) and all(everything[d] == (texts[d], 0) for d in range(100))
    assert all(everything[d][1] > 0 for d in range(161, 175))
    versions = by_id(remove_shared_blocks(docs, keep_versions=True), "n_removed_lines")
    assert all(versions[d] == (0,) for d in range(100, 125)) and versions[170][0] > 0


def test_shared_blocks_go_in_any_order_and_from_any_number_of_documents(spark):
    """Random lines made up for the test, few enough that documents repeat and reorder each other's blocks."""
    rng = random.Random(11)
    pool = ["", *(f"{i} " * rng.randint(1, 30) for i in range(40))]
    texts = {d: [x for _ in range(rng.randint(1, 6)) for at in [rng.randrange(40)] for x in pool[at:at + rng.randint(1, 5)]] for d in range(120)}
    found = by_id(remove_shared_blocks(spark.createDataFrame([(d, "\n".join(t)) for d, t in texts.items()], "doc_id long, text string")), "text")
    assert found == {d: (t,) for d, t in brute.without_shared_blocks(texts).items()}


def test_only_near_duplicates_of_whole_documents_stay_whole(spark):
    line = lambda name: " ".join(f"{name}{i}" for i in range(20))
    passage, rest = line("shared"), [line(f"rest{i}") for i in range(12)]
    long = "\n".join([passage, *rest])
    texts = {1: long, 2: f"{passage}\nand a few words", 3: long + "\none more", 4: "\n".join([passage, *rest[:8], line("new"), line("newer")]),
             5: "\n".join([passage, line("own")]), 6: "\n".join([passage, line("own")])}
    kept = by_id(remove_shared_blocks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), keep_versions=True), "text")
    assert kept == {1: (long,), 2: ("and a few words",), 3: (texts[3],), 4: (f"{line('new')}\n{line('newer')}",), 5: (line("own"),), 6: ("",)}


def test_licenses_come_from_notices_or_the_nearest_folder(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    rows = [("r/LICENSE", mit), ("r/a/x.py", "code"), ("r/a/b/LICENSE", apache), ("r/a/b/c/y.py", "code"), ("r/a/b/z.py", f"code\n{mit}\ncode"),
            ("q/x.py", None), ("top.py", ""), (None, mit)]
    found = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"r/LICENSE": "MIT", "r/a/x.py": "MIT", "r/a/b/LICENSE": "Apache-2.0", "r/a/b/c/y.py": "Apache-2.0", "r/a/b/z.py": "MIT",
                     "q/x.py": None, "top.py": None}


def test_common_words_do_not_hide_a_notice(spark):
    notice = "Dear reader, our project was released under the MIT License."
    rows = [("a/notice.txt", notice)] + [(f"b/{i}.txt", "dear reader, our project was born here") for i in range(3000)]
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string")).filter("license is not null").collect()
    assert [(r["path"], r["license"]) for r in found] == [("a/notice.txt", "MIT")]


@pytest.mark.parametrize("mark", ["# ", " * ", "// "])
def test_wrapped_notices_above_code(spark, mark):
    code = "\n".join(f"value_{i} = compute_{i}(first_{i}, second_{i})" for i in range(60))
    notices = NOTICES
    rows = [(name, "\n".join([f"{mark}Copyright the authors", mark, *(mark + x for x in textwrap.wrap(text, 60)), code])) for name, text in notices.items()]
    found = scan_licenses(spark.createDataFrame(rows + [("none", code)], "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in found} == {name: name for name in notices} | {"none": None}


def test_related_licenses_are_told_apart(spark):
    """File headers made up for the test."""
    expected = {name: f"# Copyright 2020 Some Authors. This file is under\n# the {titles[0]}; see the licence\n# file.\n\ncode()" for name, titles in TITLES.items()}
    expected |= {f"{name} as a title": f"{titles[0].replace(', v', chr(10) + 'V').upper()}\r\n\r\nCopyright (c) 2020 Some Authors" for name, titles in TITLES.items()}
    expected |= {"GPL-2.0 OR MIT": "// spdx-license-identifier: gpl-2.0-or-later or\n// mit\ncode()", "Apache-2.0 AND LicenseRef-House": "SPDX-License-Identifier: Apache-2.0 AND LicenseRef-House"}
    odd = {"a": "# unlike the MIT License, this needs no key", "b": "GNU General Public License, version 1", "c": "GNU Lesser General Public License, version 2"}
    found = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(list((expected | odd).items()), "path string, text string")).collect()}
    assert found == {name: name.removesuffix(" as a title") for name in expected} | dict.fromkeys(odd)


def test_files_do_not_inherit_past_an_unknown_license(spark):
    rows = [(1, "r/LICENSE", "MIT License"), (2, "r/x.py", ""), (3, "r/lib/COPYING", "House rules: ask first."), (4, "r/lib/a/y.py", None),
            (5, "s/LICENSE-MIT", "MIT License"), (6, "s/LICENSE-APACHE", "Apache License\nVersion 2.0"), (7, "s/z.py", "code")]
    found = {r["file_id"]: (r["license"], r["found_in"]) for r in scan_licenses(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", "r/LICENSE"), 2: ("MIT", "r/LICENSE"), 3: ("unknown", "r/lib/COPYING"), 4: ("unknown", "r/lib/COPYING"),
                     5: ("MIT", "s/LICENSE-MIT"), 6: ("Apache-2.0", "s/LICENSE-APACHE"), 7: ("Apache-2.0 OR MIT", "s/LICENSE-APACHE")}


@pytest.mark.parametrize("operator", [
    quality_rules, near_duplicates, exact_duplicates, remove_repeated_bytes, remove_shared_blocks,
    lambda d: mix_sources(d.select("doc_id", "source", word_count(F.col("text")).alias("size"))), lambda d: pack_documents(d, RANKS),
    lambda d: scan_licenses(d.select(F.col("source").alias("path"), "text"))])
def test_empty_tables_give_empty_results(no_docs, operator):
    assert operator(no_docs).count() == 0
