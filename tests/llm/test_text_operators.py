"""The text operators against libraries, brute force and exact round trips on small odd tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import chat_format, suffix_tree_lm
from kestrel.llm.byte_text import BLOCK, words
from kestrel.llm.components import connected_components, probably_in
from kestrel.llm.language_id import identify_languages, train_network
from kestrel.llm.piece_encoding import PieceCodec, decode, encode, round_trip_digests
from kestrel.llm.repeated_passages import first_owners, without_repeats
from kestrel.llm.resources import tokenizer_file
from kestrel.llm.sketch_join import FREQUENCY_BITS, join_keys, similar_documents
from kestrel.llm.source_mixing import balance, mix_sources, settle
from kestrel.llm.token_counts import TokenCounter, count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def some_text(draw: random.Random, count: int) -> str:
    return " ".join(draw.choice("the of and river stone Light maker under seven Path".split())
                    + str(draw.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, a shared passage, repeated rows, odd and long texts."""
    draw = random.Random(4)
    base = [some_text(draw, 80) for _ in range(20)]
    passage = some_text(draw, 60)
    texts = [*base, base[3], base[3], base[4].replace("the", "The", 1) + " end", base[5] + " " + passage,
             passage + " " + base[6], None, "", " \n\t", "one", "one two", "One two", "é日本 \U0001F600", "1 2 3",
             some_text(draw, 60_000), "x" * (BLOCK + 500), "ab" * 300]
    table = [(i, t, "en" if i % 3 else None, ("b", "a", None)[i % 3], 0) for i, t in enumerate(texts)]
    return [*table, table[0], table[21]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    # Extra columns with names that the operators use themselves must do no harm.
    return table.withColumns({c: F.lit(1) for c in ("id", "size", "key", "component", "n_tokens", "row")}).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def word_list(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_have_one_hash_each_wherever_they_stand(rows):
    texts = [(t or "").encode() for _, t, *_ in rows]
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes, ends = words(data, np.cumsum([0, *map(len, texts)]))
    names = [word_list(t) for _, t, *_ in rows]
    assert np.diff(ends).tolist() == [len(n) for n in names]
    known = {}
    for name, value in zip((w for n in names for w in n), hashes.tolist()):
        assert known.setdefault(name, value) == value
    assert len(set(known.values())) == len(known)


def test_token_counts_equal_the_library(documents, nothing, rows):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(vocabulary.decode())
    counter = TokenCounter(vocabulary)
    odd = ["a<|endoftext|> b", "it's  1st\r\n\n ", "\x1c\x85　", "\U00010d41 ᲊ", "aaaa" * 400]
    for text in odd:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, vocabulary).collect()}
    for i, text, *_ in rows:
        assert found[i] == (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))
    assert count_tokens(nothing, vocabulary).count() == 0


def test_piece_encoding_equals_the_library(documents, nothing, rows):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(model)
    draw = random.Random(5)
    marks = ["a", "th", " ", "  ", "\n", "▁", "<s>", "<0x0A>", "é", "힣", "\x00", "ing", "12", "日本", "!"]
    for text in ["".join(draw.choices(marks, k=draw.randrange(25))) for _ in range(2000)] + [" " * 70]:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert codec.encode(text).tolist() == ids
        assert codec.decode(np.array(ids)) == library.decode(ids)
    encoded = encode(documents, model)
    for row in decode(encoded, model, text_col="back").collect():
        assert row.token_ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.back == (row.text or "")
    assert round_trip_digests(documents, model).count() == len(rows)
    assert round_trip_digests(nothing, model).count() == 0


def test_similar_documents_equal_brute_force(documents, nothing, rows):
    sets = {}
    for i, text, *_ in rows:
        found = word_list(text)
        sets[i] = {tuple(found[j:j + 4]) for j in range(max(1, len(found) - 3))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, left in sets.items():
            for b, right in sets.items():
                if left and right and 100 * len(left & right) >= 85 * len(left | right):
                    group[a] = group[b] = min(group[a], group[b])
    result = similar_documents(documents, 4, 85).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similar_documents(nothing).count() == 0


def test_documents_that_share_only_a_passage_are_no_candidates():
    """Long documents with a tenth of their shingles in common seldom have a join key in common."""
    draw = np.random.default_rng(4)
    passage = draw.integers(0, 2**64, 150, np.uint64)
    frequency = np.ones(2**FREQUENCY_BITS, np.int64)
    keys = [set(join_keys(np.unique(np.concatenate([passage, draw.integers(0, 2**64, 1200 + 5 * i, np.uint64)])),
                          85, frequency).tolist()) for i in range(40)]
    meeting = sum(bool(a & b) for i, a in enumerate(keys) for b in keys[:i])
    assert meeting < 0.2 * 40 * 39 / 2


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (901, 901)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 900: 900, 901: 900}


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_quick_test_for_ids_misses_none(spark, count):
    ids = spark.range(count).select((F.col("id") * 37 - 900).alias("id"))
    found = {row.id for row in spark.range(-900, 190_000).where(probably_in(ids, "id")).collect()}
    known = {row.id for row in ids.collect()}
    assert known <= found and len(found - known) < 20_000


def test_suffix_arrays_find_the_first_owner_of_every_string():
    draw = random.Random(1)
    for _ in range(100):
        length = draw.choice([17, 50])
        texts = [bytes(draw.choices(b"ab\0z", [9, 9, 1, 1], k=draw.randint(length, length + 60))) for _ in range(8)]
        texts += [texts[0][:length + 3], b"a" * (length + 9)]
        owners = np.array([draw.randrange(9) for _ in texts])
        best = {}
        for text, owner in zip(texts, owners):
            for i in range(len(text) - length + 1):
                best[text[i:i + length]] = min(best.get(text[i:i + length], 99), owner)
        for text, found in zip(texts, first_owners(texts, owners, length)):
            assert found.tolist() == [best[text[i:i + length]] for i in range(len(text) - length + 1)]


@pytest.mark.parametrize("length", [50, 21, 12])
def test_repeated_passages_equal_brute_force(documents, nothing, rows, length):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    first = {}
    for i, text in sorted(texts.items()):
        for j in range(len(text) - length + 1):
            first.setdefault(text[j:j + length], i)
    for row in without_repeats(documents, length).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text), bool)
        for j in range(len(text) - length + 1):
            if first[text[j:j + length]] < row.doc_id:
                gone[j:j + length] = True
        assert (row.n_bytes, row.n_removed) == (len(text), gone.sum())
        assert row.n_spans == (np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()
        assert row.kept == np.frombuffer(text, np.uint8)[~gone].tobytes().decode(errors="ignore")
    assert without_repeats(nothing, length).count() == 0


def test_balancing_keeps_count_and_size():
    draw = random.Random(2)
    sizes = [draw.randrange(1, 500) for _ in range(3000)]
    chances = [0.37] * len(sizes)
    done = balance(sorted(sizes, reverse=True), chances, 3, True)
    assert set(done) == {0.0, 1.0}
    assert abs(sum(done) - 0.37 * len(sizes)) <= 2
    assert abs(sum(s * d for s, d in zip(sorted(sizes, reverse=True), done)) - 0.37 * sum(sizes)) <= 500
    assert balance([5], [0.5], 1, True) in ([0.0], [1.0]) and balance([], [], 1, True) == []


def test_settling_comes_as_near_as_single_swaps_can():
    draw = np.random.default_rng(6)
    for count in (1, 2, 5, 12):
        sizes, taken, wanted = draw.integers(1, 900, count), draw.random(count) < 0.5, float(draw.integers(0, 900 * count // 2))
        done = settle(sizes, taken, wanted)
        gap = abs(wanted - sizes[done].sum())
        assert gap <= abs(wanted - sizes[taken].sum())
        options = [0, *sizes[~done]], [0, *sizes[done]]
        assert gap <= min(abs(wanted - sizes[done].sum() - a + b) for a in options[0] for b in options[1]) + 1e-6


def test_each_source_comes_near_its_target(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    size = Counter()
    for row in table.select("source", "text").collect():
        size[row.source] += len(word_list(row.text))
    order = sorted(size, key=lambda source: (source is None, source or ""))
    weight = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    target, open_sources = {}, set(order)
    while open_sources:  # sources that their share would overfill stop at three times their size
        level = (sum(size.values()) - sum(target.values())) / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 3 * size[s]}
        target |= {s: 3 * size[s] if s in full else level * weight[s] for s in full or open_sources}
        open_sources -= full or open_sources
    taken = Counter()
    for row in mix_sources(table).join(table.select("doc_id", "source"), "doc_id").collect():
        taken[row.source] += row.taken
        assert row.target == pytest.approx(target[row.source]) and row.taken <= 3 * row["size"]
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in order)


def test_mixture_of_odd_documents(documents, nothing, rows):
    result = mix_sources(documents).collect()
    assert len(result) == len(rows)
    sizes = {i: len(word_list(t)) for i, t, *_ in rows}
    assert all(r["size"] == sizes[r.doc_id] and r.taken == r.copies * r["size"] and r.copies <= 3 for r in result)
    totals = {(r.source_size, r.target) for r in result}
    assert sum(t for _, t in totals) == pytest.approx(sum(s for s, _ in totals))
    again = mix_sources(documents.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in result)
    assert mix_sources(nothing).count() == 0


def test_languages_on_held_out_documents(spark, documents, nothing):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    held = F.col("doc_id") % 5 == 0
    network = train_network(table.where(~held))
    found = identify_languages(table.where(held), network).join(table, "doc_id")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right / total > 0.95
    odd = {r.doc_id: r for r in identify_languages(documents, network).collect()}
    assert [odd[i].lang_pred for i in (25, 26, 27, 32)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert train_network(nothing) is None
    assert {r.lang_pred for r in identify_languages(documents, None).collect()} == {"und"}


def test_text_scores(spark, documents, nothing, rows):
    learns = F.col("doc_id") % 7 != 2
    tokens = {i: [*word_list(t), "\0"] for i, t, *_ in rows}
    count = Counter(w for i, t, *_ in rows if i % 7 != 2 for w in tokens[i])
    slots = sum(count.values()) + len(count) + 1
    result = suffix_tree_lm.score_texts(documents, learns).collect()
    assert len(result) == len(rows)
    for row in result:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(count[w] > 0 for w in own))
        assert row.base_score == pytest.approx(sum(np.log10((count[w] + 1) / slots) for w in own))
        assert row.train_tokens == sum(count.values()) and row.score < 0
    assert suffix_tree_lm.score_texts(nothing, learns).count() == 0
    pattern = spark.createDataFrame([(i, "red green blue " * 400) for i in range(4)], "doc_id long, text string")
    told = suffix_tree_lm.score_texts(pattern, F.col("doc_id") > 0).where("doc_id = 0").first()
    assert told.score > 0.2 * told.base_score


def tree_scores(texts: dict[int, list[str]], learns: set[int]) -> dict[int, float]:
    """Scores of texts given as words, by a suffix tree over plain tuples."""
    count = Counter(tuple(t[i:i + n]) for k, t in texts.items() if k in learns for n in range(1, 5)
                    for i in range(len(t) - n + 1))
    slots = sum(c for run, c in count.items() if len(run) == 1) + sum(len(run) == 1 for run in count) + 1
    chance = {run: (c + 1) / slots for run, c in count.items() if len(run) == 1}
    left, follows = {}, {}
    for n in (2, 3, 4):
        fresh = {}
        for run, c in count.items():
            if len(run) == n and c >= 5 and c * np.log(c / count[run[:-1]] / chance[run[1:]]) >= 8:
                fresh.setdefault(run[:-1], []).append(run)
        for context, found in fresh.items():
            total, seen = count[context], sum(count[run] for run in found)
            rest = 1 - sum(count[run] - 0.5 for run in found) / total
            told = {run: (count[run] - 0.5) / total + rest * chance[run[1:]] for run in found}
            gain = sum(count[run] * np.log(told[run] / chance[run[1:]]) for run in found) + (total - seen) * np.log(rest)
            if gain >= 8:
                left[context] = rest
                follows |= told
        chance |= {run: follows.get(run, left.get(run[:-1], 1) * chance[run[1:]])
                   for run, c in count.items() if len(run) == n and c >= 5}

    def score(text: list[str], at: int) -> float:
        share = 1.0
        for n in range(min(3, at), 0, -1):
            if tuple(text[at - n:at + 1]) in follows:
                return share * follows[tuple(text[at - n:at + 1])]
            share *= left.get(tuple(text[at - n:at]), 1)
        return share * (count[(text[at],)] + 1) / slots

    assert {len(context) for context in left} == {1, 2, 3}
    return {k: sum(np.log10(score(t, i)) for i in range(len(t))) for k, t in texts.items()}


@pytest.mark.parametrize("common", [1e-6, 0.1])
def test_text_scores_equal_a_plain_suffix_tree(spark, monkeypatch, common):
    """However few words are so common that every task knows them."""
    monkeypatch.setattr(suffix_tree_lm, "COMMON", common)
    draw = random.Random(8)
    texts = {}
    for k in range(40):
        text = ["a", "b", "c"]
        while len(text) < 400:  # mostly told by the three words before, after a "p" by that alone
            told = sum(ord(w) * m for w, m in zip(text[-3:], (1, 3, 7))) % 12
            text.append("z" if text[-1] == "p" else chr(97 + (told if draw.random() < 0.6 else draw.randrange(20))))
        texts[k] = text
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    expected = tree_scores({k: [*t, "\0"] for k, t in texts.items()}, set(range(5, 40)))
    for row in suffix_tree_lm.score_texts(table, F.col("doc_id") >= 5).collect():
        assert row.score == pytest.approx(expected[row.doc_id], rel=1e-5)


def test_text_scores_keep_what_is_rare_in_a_large_corpus(spark):
    phrase = spark.createDataFrame([(i, "red green blue black " * 10) for i in range(5)], "doc_id long, text string")
    filler = spark.range(10, 40).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', 100000)").alias("text"))
    told = suffix_tree_lm.score_texts(phrase.union(filler), F.col("doc_id") > 0).where("doc_id = 0").first()
    assert told.train_tokens > 3_000_000 and told.score > 0.2 * told.base_score


def test_chats_of_every_layout(spark):
    # Made-up chats whose texts hold template marks.
    turns = [("user", "a <turn user>"), ("assistant", "b </turn>\n <\\/turn \\ é")]
    flat = spark.createDataFrame([(1, n, r, t, 0) for n, (r, t) in enumerate(turns)],
                                 "conv_id long, turn long, role string, text string, prompt int")
    nested = spark.createDataFrame([(1, turns)], "conv_id long, messages array<struct<role string, content string>>")
    shared = spark.createDataFrame([(1, [("human", turns[0][1]), ("gpt", turns[1][1])])],
                                   "conv_id long, conversations array<struct<`from` string, value string>>")
    pair = spark.createDataFrame([(1, turns[0][1], None, turns[1][1])],
                                 "conv_id long, instruction string, input string, output string")
    for table in (flat, nested, shared, pair):
        formatted = chat_format.format_chats(table)
        row = formatted.select(chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss_text(
            F.col("formatted"), F.col("loss_spans")).alias("learnt")).first()
        assert [tuple(t) for t in row.turns] == turns and row.learnt == turns[1][1]
    assert chat_format.chat_digests(flat.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, None, None, None), (1, 1, "a b>", "x"), (1, 1, "a b>", "x")],
                                "conv_id long, turn long, role string, text string")
    row = chat_format.format_chats(odd).select(chat_format.read_turns(F.col("formatted")).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [("", ""), ("a b>", "x"), ("a b>", "x")]
    with pytest.raises(ValueError):
        chat_format.canonical_turns(spark.range(1))


def test_chats_of_several_layouts_in_one_table(spark):
    """Every row's layout is told by what it fills; made-up chats."""
    table = spark.createDataFrame([
        (1, [("human", "a"), ("assistant", "b")], None, None, None), (2, None, "c", "d", None), (3, [], "e", None, None),
        (4, None, "f", None, "g"), (5, [("user", "h")], "i", "j", "k"), (6, None, None, None, None)],
        "conv_id long, messages array<struct<role string, content string>>, prompt string, completion string, response string")
    found = {}
    for row in chat_format.canonical_turns(table).orderBy("conv_id", "turn").collect():
        found.setdefault(row.conv_id, []).append((row.turn, row.role, row.text))
    assert found == {1: [(0, "user", "a"), (1, "assistant", "b")], 2: [(0, "user", "c"), (1, "assistant", "d")],
                     3: [(0, "user", "e")], 4: [(0, "user", "f"), (1, "assistant", "g")], 5: [(0, "user", "h")]}


def test_tables_of_the_suffix_tree_find_what_they_hold():
    draw = np.random.default_rng(3)
    for count in (0, 1, 5000):
        keys = np.unique(draw.integers(0, 2**64, count, dtype=np.uint64))
        wanted = np.concatenate([draw.permutation(keys), keys, draw.integers(0, 2**64, 100, dtype=np.uint64),
                                 np.array([0, 2**64 - 1], np.uint64)])
        places = {key: i for i, key in enumerate(keys.tolist())}
        at, place = suffix_tree_lm.Table(keys, np.arange(len(keys))).find(wanted)
        assert list(zip(at.tolist(), place.tolist())) == [
            (i, places[key]) for i, key in enumerate(wanted.tolist()) if key in places]
        assert suffix_tree_lm.unique(wanted).tolist() == sorted(set(wanted.tolist()))
    assert not len(suffix_tree_lm.unique(wanted[:0]))
