"""Corpus jobs on small tables, compared with brute force. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pushlake.llm import line_dedup, mixing, ngram_join, queries, topk_search, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, line string, size string"


def _docs(spark, rows):
    """(doc_id, text, source) rows with more columns, some named like the jobs' own."""
    full = [(i, t, "en", s, len(t or ""), "kept", "kept") for i, t, s in rows]
    return spark.createDataFrame(full, DOCS)


def _words(pick, n):
    return [f"w{pick.randint(0, 400)}" for _ in range(n)]


def _corpus(pick):
    rows = [(1, None, "a"), (2, "", "b"), (3, " \n ", None), (4, "One", "a"), (5, "one", "a"), (None, "one", "c")]
    for base in range(12):
        words = _words(pick, pick.randint(20, 60))
        rows.append((len(rows) + 10, " ".join(words), "a"))
        for _ in range(pick.randint(0, 5)):
            edited = list(words)
            for _ in range(pick.randint(0, 3)):
                edited[pick.randrange(len(edited))] = "new"
            rows.append((len(rows) + 10, " ".join(edited), pick.choice("abc")))
    return rows + rows[-2:]


def _groups(rows):
    sets = []
    for _, text, _ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a & b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    ids = [min([r[0] for k, r in enumerate(rows) if root[k] == g and r[0] is not None], default=None) for g in root]
    return Counter((r[0], len(s), i) for r, s, i in zip(rows, sets, ids))


@pytest.mark.parametrize("seed", [1, 2])
def test_ngram_join_equals_brute_force(spark, seed):
    rows = _corpus(random.Random(seed))
    assert Counter(map(tuple, ngram_join.ngram_join(_docs(spark, rows)).collect())) == _groups(rows)


def test_repeated_and_near_equal_lines_stay_once(spark):
    shared = "this line of text is long enough to be compared with all of the others in the corpus"
    rows = [
        (1, f"{shared}\nshort\nfirst only, and long enough to be compared with the other lines", "a"),
        (2, f"short\n{shared.upper()}\nshort", "a"),
        (3, f"{shared}s\n{shared}", "a"),
        (4, None, "a"),
        (5, "", "a"),
    ]
    found = {r.doc_id: r for r in line_dedup.dedup_lines(_docs(spark, rows), counts=True).collect()}
    assert [found[i].text for i in range(1, 6)] == [rows[0][1], "short\nshort", "", None, ""]
    assert [(found[i].lines, found[i].lines_removed) for i in range(1, 6)] == [(3, 0), (3, 1), (2, 2), (0, 0), (1, 0)]
    assert {r.line for r in found.values()} == {"kept"}


def test_short_sentences_that_repeat_stay_once(spark):
    text = "Released under the MIT License.\n今天天气很好。\n}\nThank you\nNote"
    rows = [(1, text, "a"), (2, text, "a"), (3, "Released under the MIT Licence.", "a")]
    rows += [(4, "the minutes are kept on page 12", "a"), (5, "the minutes are kept on page 13", "a")]
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(_docs(spark, rows)).collect()}
    assert found == {1: text, 2: "}\nThank you\nNote", 3: rows[2][1], 4: rows[3][1], 5: ""}


def _line_shingles(line):
    return {line[i : i + 8] for i in range(len(line) - 7)}


def test_near_lines_are_found_wherever_they_differ(spark):
    pick = random.Random(4)
    pairs = [("the minutes of the meeting are kept on page 12", "the minutes of the meeting are kept on page 13")]
    for i in range(400):
        line = "".join(pick.choice("abcdefghijklmnopqrstuvwxyz" + " " * (i % 2 * 5)) for _ in range(pick.randint(82, 120)))
        at = (0, len(line) // 2, len(line) - 1)[i % 3]
        pairs.append((line, line[:at] + "#" + line[at + 1 :]))
    assert all(len(_line_shingles(a) & _line_shingles(b)) >= 0.8 * len(_line_shingles(a) | _line_shingles(b)) for a, b in pairs)
    rows = [(i, line, "a") for i, line in enumerate(line for pair in pairs for line in pair)]
    left = {r.doc_id for r in line_dedup.dedup_lines(_docs(spark, rows)).where("text != ''").collect()}
    assert left >= {2 * i for i in range(len(pairs))} and len(left) <= 1.005 * len(pairs)


def test_all_lines_of_a_crowded_band_are_compared(spark):
    pick = random.Random(6)
    ends = ["".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(60)) for _ in range(150)]
    lines = [f"https://example.org/archive/of/all/pages/{end}{last}" for last in "12" for end in ends]
    hashed = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_hash long, line string")
    found = {r.node: r.component for r in line_dedup.near_lines(hashed, 40, 1, 0.8).collect()}
    assert found == {i: i % 150 for i in range(300)}


def _shuffled_bytes(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {file: file.stat().st_size for folder in folders for file in Path(folder.getPath()).glob("*/shuffle_*.data")}


def test_unlike_lines_of_a_crowded_band_take_little_disk(spark, monkeypatch):
    pick = random.Random(8)
    # 130 of 230 runs are the same in any two lines, so most of them share several bands.
    phrase, *ends = ("".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(137)) for _ in range(401))
    lines = [phrase + end[:50] for end in ends] + [phrase + ends[7][:49] + "#"]
    hashed = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_hash long, line string")
    monkeypatch.setattr(line_dedup, "BLOCK", 150)
    before = _shuffled_bytes(spark)
    found = {r.node: r.component for r in line_dedup.near_lines(hashed, 8, 3, 0.8).collect()}
    assert found == {7: 7, 400: 7}
    written = sum(size for file, size in _shuffled_bytes(spark).items() if file not in before)
    assert written < 20 * sum(map(len, lines))


def test_mix_meets_targets(spark):
    pick = random.Random(4)
    rows = [(i, " ".join(_words(pick, pick.randint(1, 20))), pick.choice(["a", "a", "a", "b", None])) for i in range(300)]
    rows += [(900, None, "empty"), (901, "", "a"), rows[0]]
    mixed = mixing.mix_sources(_docs(spark, rows)).toPandas()
    total = mixed["size"].sum()
    assert total == sum(len((t or "").split()) for _, t, _ in rows)
    for _, part in mixed.groupby("source", dropna=False):
        assert (part["copies"] <= 2).all() and part["target"].iloc[0] <= 2 * part["source_size"].iloc[0] + 1e-6
        assert abs((part["copies"] * part["size"]).sum() - part["target"].iloc[0]) <= 20
    assert mixed.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(1.5 * total)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(120, 40)), 1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(200, None), (250, [float("nan")] * 40), (251, [None] * 40), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = topk_search.top_k(table, F.col("vec_id") % 50 == 0, "vec_id", "embedding").collect()
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for q in (0, 50, 100):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(120) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, found)) == expected


def test_toxicity_generalises_to_held_out_texts(spark):
    pick = random.Random(6)
    insults = ["blockhead", "nitwit", "dunce"]
    rows = []
    for i in range(400):
        words = _words(pick, 40)
        if i % 4 == 0:
            words[3:3] = pick.sample(insults, 2)
        rows.append((i, " ".join(words), "a"))
    docs = _docs(spark, [*rows, (900, None, "a")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).toPandas().set_index("doc_id")["toxicity"]
    held_out = scored.loc[300:399]
    assert ((held_out >= 0.3) == (held_out.index % 4 == 0)).mean() > 0.97 and 0 <= scored[900] < 0.3
    assert toxicity.fit(docs, labels.where("toxic = 0")).score(np.array([1])) < 0.01


def test_encoded_documents_have_a_digest_of_their_decoded_text(spark, data_dir):
    docs = _docs(spark, [(1, "one two three", "a"), (2, None, "a")])
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode(spark, docs, str(data_dir)).collect()}
    library = Tokenizer.from_file(queries.vocabulary(queries.WORD_VOCABULARY))
    decoded = library.decode(library.encode("one two three", add_special_tokens=False).ids, skip_special_tokens=False)
    assert found == {1: hashlib.sha256(decoded.encode()).hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_stages_handle_empty_tables_and_keep_columns(spark, tmp_path, data_dir):
    docs = _docs(spark, _corpus(random.Random(9)))
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.where("false")):
            out = stage(spark, table, str(data_dir / "sf0.001"))
            rows = out.count()
            assert rows or table is not docs, name
            if name != corpus_pipeline.STAGES[-1][0]:
                assert out.columns == docs.columns, name
