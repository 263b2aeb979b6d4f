"""The corpus operators on small tables with odd rows, against brute force.

All texts, credentials among them, are made up for these tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stageflow.llm import (
    common,
    license_scan,
    line_dedup,
    lm_scoring,
    mixing,
    multi_index,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
)

# The operators' own names for intermediate columns, as columns of the input.
CLASHES = "key string, row string, stats string, copies int, size int"
SCHEMA = f"doc_id bigint, text string, lang string, source string, {CLASHES}"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words))


LONG = prose(1, 60)
TEXTS = [LONG, LONG + " end", LONG, "", None, "one", "one", prose(2, 3000),
         prose(3, 40) + "\n" + prose(4, 30), prose(5, 20) + "\n" + prose(4, 30) + "\n\n",
         prose(3, 40).replace(" ", " changed ", 1), "Ünï cödé  😀 text\x0bhere", "\n \n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 2}", *["x"] * 3, 1, 1) for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "null id", None, None, *["x"] * 3, 1, 1), (None, None, None, None, *[None] * 5)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups_equal_all_pairs(docs, nothing):
    rows = simhash.near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert len(rows) == docs.count()
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if ((rows[a].fingerprint ^ rows[b].fingerprint) & (1 << 64) - 1).bit_count() <= 4:
            group = [group[a] if g == group[b] else g for g in group]
    for i, row in enumerate(rows):
        ids = [r.doc_id for g, r in zip(group, rows) if g == group[i] and r.doc_id is not None]
        assert row.component_id == min(ids, default=None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.drop_near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("distance", [3, 4])
def test_ball_hashing_finds_every_near_pair(spark, distance):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for seed in list(prints):
        for flips in (2, 3, 4, 5):
            prints.add(seed ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = dict(simhash.near_fingerprints(spark.createDataFrame(signed, "fingerprint bigint"), distance).collect())
    for (a,), (b,) in itertools.combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
            assert found.get(a, a) == found.get(b, b)


def test_a_bucket_of_fingerprints_takes_little_memory():
    prints = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 3000)
    bucket = pa.table({"fingerprint": prints, "flips_left": np.full(len(prints), 2)})
    tracemalloc.start()
    try:
        simhash._bucket_links(list(range(7)), 4)(bucket)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_fingerprint_counts_repeated_shingles_and_ignores_ascii_case():
    assert simhash.fingerprint(b"") == simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"A b C") == simhash.fingerprint(b"a  b\tc")


def test_repeated_lines_equal_brute_force(docs, nothing):
    got = sorted((-1 if r.doc_id is None else r.doc_id, n) for r in line_dedup.line_report(docs).collect()
                 for n in r.removed)
    seen, want = [], []
    for number, text in [(-1, "null id"), *enumerate(TEXTS)]:
        for n, line in enumerate((text or "").encode().split(b"\n")):
            words = line.split()
            if words and any(words == s or len(words) >= 5 and len(s) >= 5 and line_dedup.within_one_edit(
                    line, b" ".join(s)) for s in seen):
                want.append((number, n))
            if words:
                seen.append(words)
    # The first document occurs twice and is reported twice.
    assert sorted(set(got)) == want
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()}[9] == prose(5, 20) + "\n\n"
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


@pytest.mark.parametrize("size", [8, 40])
def test_the_last_line_of_a_chain_is_repeated(spark, size, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BLOCK", 2)
    first, step = prose(size, size).split(), max(1, size // 10)
    chain = [["new"] * n * step + first[n * step:] for n in range(6)] + [prose(99, size).split()]
    rows = spark.createDataFrame([(n, " ".join(line)) for n, line in enumerate(chain)], "doc_id int, text string")
    found = line_dedup.line_report(rows).where("size(removed) > 0").collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("a, b, near", [
    (b"a b c", b"a x c", True), (b"a b c", b"a c", True), (b"a b c", b"b c", True), (b"a b", b"a b", True),
    (b"a b c", b"c b a", False), (b"a b c d", b"a b", False), (b"a b c", b"a b c d", True)])
def test_one_edit(a, b, near):
    assert line_dedup.within_one_edit(a, b) == line_dedup.within_one_edit(b, a) == near


def test_long_lines_may_differ_by_a_tenth_of_their_words(spark):
    draw, lines = random.Random(8), []
    for size in (17, 18, 19, 20, 21, 29, 30, 45, 80, 131, 400):
        line = prose(size, size).split()
        lines.append(line)
        for edits in {1, 2, size // 10, size // 10 + 1}:
            for _ in range(3):
                other = line.copy()
                for at in sorted(draw.sample(range(size), edits), reverse=True):
                    other[at:at + 1] = draw.choice([[], ["new"], ["new", other[at]]])
                lines.append(other)
    lines += [["the"] * 300, ["the"] * 280, ["the"] * 200]

    def edits(a: list[str], b: list[str]) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    want = [n for n, line in enumerate(lines) if any(
        abs(len(line) - len(s)) <= len(s) // 5 and edits(line, s) <= max(1, max(len(line), len(s)) // 10)
        for s in lines[:n])]
    rows = spark.createDataFrame([(n, " ".join(line)) for n, line in enumerate(lines)], "doc_id int, text string")
    assert [r.doc_id for r in line_dedup.line_report(rows).orderBy("doc_id").collect() if r.removed] == want


def test_only_lines_with_a_likely_partner_are_moved(spark, monkeypatch):
    """Long lines that share a phrase meet as sketches; their texts stay, except those of near lines."""
    kept, stored = {}, line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda frame, name: kept.setdefault(name, stored(frame, name)))
    phrase = " ".join(f"shared{i}" for i in range(12))
    texts = [phrase + "".join(f" own{n}x{i}" for i in range(18)) for n in range(20)]
    texts.append(texts[7].replace("own7x3", "other"))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.doc_id for r in line_dedup.line_report(rows).collect() if r.removed] == [20]
    assert kept["compared-lines"].count() == 21
    assert kept["likely-lines"].count() == 2


def test_an_edit_turns_two_bits_of_a_sketch_at_most():
    words = [b"a", b"b", b"a", b"c", b"a"] * 9
    sketch = np.frombuffer(line_dedup.line_sketch(words), np.uint8)

    def apart(other: list[bytes]) -> int:
        return int(np.bitwise_count(sketch ^ np.frombuffer(line_dedup.line_sketch(other), np.uint8)).sum())

    assert apart(words[::-1]) == 0
    for i in range(len(words)):
        assert apart(words[:i] + words[i + 1:]) == 1
        assert apart(words[:i] + [b"new"] + words[i + 1:]) in (0, 2)


def test_lines_are_cut_out_once(spark):
    rows = spark.createDataFrame([(1, "a b\nc"), (2, "a b"), (3, "a b\nd")], "doc_id int, text string")
    cleaned = line_dedup.drop_repeated_lines(rows)
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("_without_lines(") == 1
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: "a b\nc", 3: "d"}


def test_seeds_travel_in_parcels():
    """A batch sends a row for each part, not for each seed, and every seed arrives."""
    texts = [f"{prose(n, 40)}\n  {prose(n, 25)}\r\n".replace(" ", " \t" if n % 2 else " ") for n in range(50)] + [None, ""]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.binary())})
    parcels = list(line_dedup._seed_parcels(iter([batch]), 4))
    assert sum(map(len, parcels)) == 4
    got = [(r["seed"], r["hash"]) for b in line_dedup._unpacked(iter(parcels)) for r in b.to_pylist()]
    seeds, hashes = line_dedup.line_seeds([t and t.encode() for t in texts])
    assert len(got) > 500 and sorted(got) == sorted(zip(seeds.tolist(), hashes.tolist()))
    assert set(hashes.tolist()) == {h for t in texts for _, h, _ in line_dedup.line_prints(t and t.encode())}


def test_seeds_go_whole_across_batches():
    """A seed's lines share the smallest hash, wherever its rows are cut."""
    seeds, hashes = [1, 2, 2, 2, 3, 3, 4, 4, 5], [9, 8, 7, 8, 6, 6, 4, 5, 1]
    for size in range(1, 10):
        batches = [pa.RecordBatch.from_pydict({"seed": seeds[i:i + size], "hash": hashes[i:i + size]})
                   for i in range(0, 9, size)]
        found = [row for batch in line_dedup._shared_seed_rows(iter(batches)) for row in batch.to_pylist()]
        assert {(r["leader"], r["hash"]) for r in found} == {(7, 7), (7, 8), (4, 4), (4, 5)}


def test_quality_rules_reject_junk_and_keep_prose(spark, docs, nothing):
    junk = [" ".join(w + "###" for w in prose(i, 50).split()) for i in range(5)]
    shouting = [" ".join(w.upper() + "!!" for w in prose(i, 50).split()) for i in range(5)]
    good = [prose(i, 80) for i in range(100, 160)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + junk + shouting)], "doc_id bigint, text string")
    kept = {r.doc_id for r in quality_rules.assess_quality(rows).where("kept").collect()}
    assert kept == set(range(60))
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.assess_quality(nothing).count() == 0
    assert quality_rules.keep_good_documents(nothing).count() == 0


def test_repeated_words_are_counted_once():
    words = b"a b c d e f a b c d e f".split()
    assert quality_rules.repeated_words(words) == 12
    assert quality_rules.repeated_words(b"x x x x x x".split()) == 6
    assert quality_rules.repeated_words(b"a b c d".split()) == 0


def test_mix_meets_targets(spark, docs, nothing):
    rows = [(i, prose(i, 5 + i % 40), "en", ["a", "b", "c", None][min(3, i % 7)]) for i in range(700)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    mixed = mixing.mix_sources(table).select("row.source", "size", "source_size", "target", "copies").collect()
    total = sum(r.size for r in mixed)
    assert math.isclose(sum({r.source: r.target for r in mixed}.values()), 1.5 * total)
    for source, target in {r.source: r.target for r in mixed}.items():
        own = [r for r in mixed if r.source == source]
        assert target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.copies * r.size for r in own) - target) <= 10
    assert max(r.copies for r in mixed) <= 2
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.take_mix(nothing).count() == 0


def test_mix_balances_given_rates(spark):
    rows = [(i, prose(i, 20), "s", 0.5 if i % 2 else 1.5) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, rate double")
    mixed = mixing.mix_sources(table, share=1.2, prior=F.col("rate")).groupBy("row.rate").agg(
        F.avg("copies").alias("copies")).collect()
    often = {r.rate: r.copies for r in mixed}
    assert math.isclose(often[0.5] + often[1.5], 2.4, abs_tol=0.01)
    assert math.isclose(often[0.5], 0.6, abs_tol=0.1) and math.isclose(often[1.5], 1.8, abs_tol=0.1)


def test_packing_keeps_every_word(docs, nothing):
    pieces = packing.packed_texts(docs, lengths=(16, 64, 256)).collect()
    rebuilt = Counter()
    for _, own in itertools.groupby(sorted((r.doc_id or 0, r.first_word, r.text) for r in pieces if r.doc_id),
                                    key=lambda r: r[0]):
        rebuilt["".join(text for *_, text in own)] += 1
    assert rebuilt == Counter(t for t in TEXTS[1:] if t and t.split())
    for _, own in itertools.groupby(sorted((r.sequence_id, r.start, r.n_words, r.capacity) for r in pieces),
                                    key=lambda r: r[0]):
        end = 0
        for _, start, words, capacity in own:
            assert start == end
            end += words
        assert end <= capacity and capacity == min(n for n in (16, 64, 256) if n >= end)
    assert packing.packed_texts(nothing).count() == 0


def test_best_fit_fills_the_tightest_gap():
    places, starts, lengths = packing.best_fit([60, 50, 14, 4], (64,))
    assert places == [0, 1, 1, 0] and starts == [0, 0, 50, 60] and lengths == [64, 64]


def test_licences(spark, nothing):
    texts = ["All rights reserved. ALL RIGHTS RESERVED, cc-by", "this is released under the mit license", "cc", None,
             "redistribution and use in source and also binary forms with or without modification are permitted"]
    rows = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id bigint, text string")
    found = license_scan.scan_licenses(rows).orderBy("doc_id").collect()
    assert len(found) == 10
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found[::2]] == [
        (3, 0, 6, "cc-by,reserved", "cc-by,reserved"), (0, None, None, "", "mit"), (0, None, None, "", ""),
        (0, None, None, "", ""), (0, None, None, "", "bsd")]
    assert license_scan.scan_licenses(nothing).count() == 0


def test_words_that_name_a_licence_must_match(spark):
    texts = {"This work is licensed under the GNU General Public License version 2": "gpl",
             "This work is licensed under the GNU General Public License version 3": "gpl,gpl-3.0",
             "This work is now licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
             "licensed under a Creative Commons Attribution NonCommercial 4.0 International License": "",
             "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
             "licensed under CC BY-NC-SA 4.0": "cc-by"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = license_scan.scan_licenses(rows).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(texts.values())


def test_secrets_and_their_complements(spark, nothing):
    weak = "https://db.example.test/x"
    texts = ["token=abc token=token:abcdefgh12", f"😀 Password: 'hunter2222' {weak}", weak, None, "AKIA" + "B2" * 8]
    rows = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id bigint, text string")
    found = secret_scan.scan_secrets(rows).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.base_text, r.span_text) for r in found[::2]] == [
        (0, 0, "", ""), (1, 0, "assign:2:23", "assign:2:23,endpoint:25:50"), (0, 0, "", ""), (0, 0, "", ""),
        (0, 1, "access:0:20", "access:0:20")]
    assert secret_scan.scan_secrets(nothing).count() == 0


def test_scope_is_the_gap_between_secret_and_complement(spark):
    # Made-up credentials.
    token, link, key = "token=" + "aB3." * 75, "https://db.example.test/?q=" + "x" * 300, "aB3d" * 10
    texts = [f"{token}{' ' * 200}user=bob", f"{token}{' ' * 201}user=bob", f"{link} {key}", f"{key} {link}",
             f"user=bob{' ' * 200}{token}", f"user=bob{' ' * 201}{token}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = secret_scan.scan_secrets(rows).orderBy("doc_id").collect()
    assert [len(r.spans) for r in found] == [2, 1, 2, 2, 2, 1]


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 8)).tolist()
    vectors[10:20] = [vectors[0]] * 10
    rows = [*enumerate(vectors), (400, None), (450, [0.0] * 8), (500, [math.nan] * 8), (550, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in multi_index.nearest_vectors(table).collect()}
    unit = multi_index.unit_rows(np.array(vectors))
    for query in range(0, 300, 50):
        scores = (unit * unit[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert [found[query, n + 1][0] for n in range(5)] == order
    assert len(found) == 30
    assert multi_index.nearest_vectors(table.where("false")).count() == 0


def test_equal_cosines_are_ranked_by_id(spark):
    # Powers of two leave the direction, and so the cosine, exactly as it is.
    rows = [(i, [3.0 * 2 ** (i % 9), 4.0 * 2 ** (i % 9)]) for i in range(60, 0, -1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = multi_index.nearest_vectors(table).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(50, n) for n in range(1, 6)]


def test_recall_where_cells_are_left_out(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(60, 16))
    vectors = np.repeat(centres, 50, axis=0) + draw.normal(scale=0.3, size=(3000, 16))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in multi_index.nearest_vectors(table, share=0.1, least=100).collect()}
    unit = multi_index.unit_rows(vectors)
    cosines = unit[::50] @ unit.T
    want = {(50 * n, int(i)) for n, row in enumerate(cosines) for i in [j for j in np.argsort(-row)[:6] if j != 50 * n][:5]}
    assert len(found) == 300 and len(found & want) >= 0.9 * len(want)


def test_token_counts_equal_the_library(docs, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    draw = random.Random(3)
    texts = ["".join(draw.choices("abAB' <|endoftx>\n1½é日😀", k=draw.randint(0, 40))) for _ in range(2000)]
    texts += ["a" * 999, "x<|endoftext|>y", *[t or "" for t in TEXTS]]
    with open(file, encoding="utf-8") as vocabulary:
        counter = token_counts.TokenCounter(vocabulary.read())
    assert counter.counts(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_tokens(docs, file).count() == docs.count()
    assert token_counts.count_tokens(nothing, file).count() == 0


def test_model_prefers_text_like_the_corpus(spark, nothing):
    words = [prose(i, 1) for i in range(30)]
    texts = [" ".join(random.Random(i).choices(words, k=40)) for i in range(60)]
    strange = " ".join(w[::-1] + "z" for w in texts[0].split())
    rows = spark.createDataFrame([*((i, t, "en") for i, t in enumerate(texts)), (99, strange, None), (98, None, None)],
                                 "doc_id bigint, text string, lang string")
    scores = {r.doc_id: r for r in lm_scoring.score_documents(rows, F.col("doc_id") >= 50).collect()}
    assert scores[50].score > scores[50].base_score * 1.05 and scores[50].score > scores[99].score
    assert scores[98].n_tokens == scores[98].n_known == 1
    seen = Counter(w for t in texts[:50] for w in [*t.split(), "\n"])
    total = sum(seen.values())
    assert scores[99].train_tokens == total and scores[99].n_known == 1
    assert math.isclose(scores[51].base_score, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1))
                                                   for w in [*re.split(r" ", texts[51]), "\n"]))
    assert lm_scoring.score_documents(nothing, F.lit(False)).count() == 0


def _plain_chance(texts: list[bytes], before: bytes, byte: int, order: int) -> float:
    """The model's rule for one byte, counted afresh from padded training texts."""
    if order < 0:
        return 1 / 256
    context = before[len(before) - order:]
    after = Counter(t[i] for t in texts for i in range(lm_scoring.ORDER, len(t)) if t[i - order:i] == context)
    total = after.total()
    if not total:
        return _plain_chance(texts, before, byte, order - 1)
    weight = lm_scoring.SHORTER_WEIGHT * len(after)
    if byte in after:
        return (after[byte] + weight * _plain_chance(texts, before, byte, order - 1)) / (total + weight)
    unseen = 1 - sum(_plain_chance(texts, before, b, order - 1) for b in after)
    escape = weight * unseen / (total + weight)
    return escape * _plain_chance(texts, before, byte, order - 1) / unseen


def test_scores_equal_a_plain_model_that_reads_across_words(spark):
    learnt, scored = ["ab abc  Abd", "the then\nab", "", None, "b é the ab"], ["ab then abc", "abc ab then", "zé", None]
    rows = spark.createDataFrame(list(enumerate(learnt + scored)), "doc_id int, text string")
    found = {r.doc_id: r.score for r in lm_scoring.score_documents(rows, F.col("doc_id") >= len(learnt)).collect()}

    tokens = [[*(t or "").lower().encode().split(), b"\n"] for t in learnt + scored]
    start = b" " * lm_scoring.ORDER
    model = [start + b" ".join(t) for t in tokens[:len(learnt)]]
    seen = Counter(w for t in tokens[:len(learnt)] for w in t)
    for number, words in enumerate(tokens):
        before, expected = start, 0
        for word in words:
            by_bytes = 1
            for byte in word if word == b"\n" else word + b" ":
                by_bytes *= _plain_chance(model, before, byte, lm_scoring.ORDER)
                before += bytes([byte])
            expected += math.log10(by_bytes / 2 + seen[word] / seen.total() / 2)
        assert math.isclose(found[number], expected, rel_tol=1e-9)
    assert found[len(learnt)] != found[len(learnt) + 1]


def test_shards_ask_for_the_model_in_little_space(spark, monkeypatch):
    """Many small shards give the same scores, and the tables kept meanwhile take less than twice the texts' space."""
    kept = []

    def stored(frame, name):
        kept.append(common.stored(frame, name))
        return kept[-1]

    monkeypatch.setattr(lm_scoring, "stored", stored)
    words = prose(1, 2000).split()
    texts = [" ".join(random.Random(i).choices(words, k=300)) for i in range(1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(2)
    whole = {r.doc_id: r.score for r in lm_scoring.score_documents(rows, F.col("doc_id") % 7 == 2).collect()}
    monkeypatch.setattr(lm_scoring, "SHARD_BYTES", 100_000)
    kept.clear()
    parted = {r.doc_id: r.score for r in lm_scoring.score_documents(rows, F.col("doc_id") % 7 == 2).collect()}
    assert parted == pytest.approx(whole, rel=1e-12) and len(parted) == len(texts)
    files = {file.removeprefix("file://") for table in kept for file in table.inputFiles()}
    assert sum(map(os.path.getsize, files)) < 2 * sum(map(len, texts))


def test_byte_chances_sum_to_one():
    words = [b"abab", b"abc", b"b", b"the", b"then", b"ab"]
    keys, _ = lm_scoring.text_grams([[*words, b"\n"], [b"xab", b"\n"]])
    after = np.arange(256) | int.from_bytes(b"n ab") << 8
    every = np.unique(np.concatenate((keys, after)))
    counts = np.array([(keys == k).sum() for k in every])
    order, chances = lm_scoring.level_chances(every, counts, range(lm_scoring.ORDER + 1))
    assert math.isclose(chances[np.isin(every[order], after)].sum(), 1)
