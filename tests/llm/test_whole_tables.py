"""Page texts, token counts, chats and mixes on tables with odd rows, compared with plain code.

All texts and chat turns are made up for the tests.
"""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pushlake.llm import chat_format, html_text, mixing, queries, token_count


def test_page_texts_of_a_table(spark):
    page = "<nav>Home</nav><article><p>The river rose in the night &amp; reached the mill.</p></article>"
    rows = [(1, "u", page, "own"), (2, None, None, "own"), (3, "u", "", "own"), (None, "u", page, None), (1, "u", page, "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(((r.page_id, r.url, r.text) for r in html_text.extract_text(pages).collect()), key=repr)
    text = "The river rose in the night & reached the mill."
    assert found == sorted([(1, "u", text), (2, None, ""), (3, "u", ""), (None, "u", text), (1, "u", text)], key=repr)
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_token_counts_of_a_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_VOCABULARY)
    library = Tokenizer.from_file(path)
    texts = ["one two", None, "", "one two", "\n" * 30_000, "word " * 40_000, "中文 é <|endoftext|>"]
    rows = [(i % 5 or None, text, "own", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string, n_tokens int")
    found = token_count.count_tokens(docs, path)
    expected = [(i, text, n, len(library.encode(text or "", add_special_tokens=False).ids)) for i, text, n, _ in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert token_count.count_tokens(docs.limit(0), path).collect() == []


def test_formatted_chats_say_what_their_turns_say(spark):
    pick = random.Random(5)
    pieces = ["<|im_end|>", "<|im_start|>", "assistant", "\n", "ok", "\\", "<|", "|>", " "]
    rows = [
        (pick.choice([1, 2, 3, None]), pick.choice([0, 1, 2, None]), pick.choice(["user", "assistant", None]),
         pick.choice([None, "", "".join(pick.choices(pieces, k=6))]), "own")
        for _ in range(60)
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    said = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    found = chat_format.format_conversations(turns).collect()
    assert len(found) == len(said)
    for row in found:
        expected = [(role, text) for *_, role, text in sorted(said[row.conv_id])]
        assert [t[:2] for t in chat_format.parse(row.formatted)] == expected
        learned = [chat_format.unescape(row.formatted[s.start : s.end]) for s in row.loss_spans]
        assert learned == [text for role, text in expected if role == "assistant"]
    assert chat_format.format_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize("slices", [1, 8, 1024])
def test_a_mix_equals_drawing_by_sorted_keys(spark, slices):
    pick = random.Random(6)
    rows = [(i, " ".join(["word"] * pick.randint(0, 30)), pick.choice(["a", "a", "a", "b", "c", None]), i / 100 + 0.5) for i in range(250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, worth double")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(3), "doc_id", "text"), 11) + 0.5) / 2.0**53
    keys = {r.doc_id: r.key for r in docs.select("doc_id", (-F.log(uniform) / F.col("worth")).alias("key")).collect()}
    mixed = mixing.mix_sources(docs, quality=F.col("worth"), seed=3, slices=slices).collect()
    for source in {r.source for r in mixed}:
        own = sorted((r for r in mixed if r.source == source), key=lambda r: keys[r.doc_id])
        whole = own[0].target // own[0].source_size
        rest, upto, expected = own[0].target - whole * own[0].source_size, 0, []
        for row in own:
            expected.append(whole + (rest > 0 and upto + row.size / 2 <= rest))
            upto += row.size
        assert [r.copies for r in own] == expected, source
