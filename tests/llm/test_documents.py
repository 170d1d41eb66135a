"""Document operators against brute force on small made-up texts, odd rows included."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.llm import exact_dedup, fingerprints, mixing, packing, repeated_passages, sharding, similarity_join, suffix_arrays
from zonecast.llm import token_counts, token_files, tokens, toxicity
from zonecast.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, source string, row string, size int"
BASE = " ".join(f"w{i}" for i in range(120))
# Made-up rows: nulls, blanks, repeats, near copies, a long text and columns with clashing names.
ROWS = [
    (1, BASE, "a", "x", 1), (2, BASE.replace(" ", "\n"), "a", "x", 1), (3, BASE + " more", "b", None, 2), (4, "", "b", "y", 3),
    (5, None, None, "z", None), (6, "a b", "c", "x", 1), (6, "a b", "c", "x", 1), (None, "A B", "c", "x", 1),
    (8, "é" * 300 + " <|endoftext|> end", "a", "x", 1), (9, " ".join(f"v{i % 997}" for i in range(9000)), "d", "x", 1), (10, "   ", "d", "x", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none):
    got = exact_dedup.exact_duplicates(docs, size=64).collect()
    texts = Counter(" ".join((r[1] or "").split()) if (r[1] or "").strip() else ("" if not r[1] else " ") for r in ROWS)
    assert len(got) == len(ROWS) and sum(r.kept for r in got) == len(texts)
    assert {r.doc_id: r.keep_id for r in got if r.doc_id in (1, 2, 5)} == {1: 1, 2: 1, 5: 4}
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert exact_dedup.without_exact_duplicates(docs).columns == docs.columns


def test_shuffled_frames_keep_the_right_rows(spark):
    """Made-up pairs of texts; a shuffle deals rows otherwise when other columns are read."""
    rows = [(i, f"{BASE} {i // 2} {BASE} {'' if i % 2 else ' '}", str(i)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra string").repartition(7)
    assert sorted(exact_dedup.without_exact_duplicates(docs).collect()) == rows[::2]
    assert similarity_join.without_near_duplicates(docs).collect() == [rows[0]]


def test_shared_addresses_get_new_ones(docs):
    def crowded(block, seed):
        return F.struct((F.xxhash64(block) % (3 if seed == 0 else 2**60)).alias("a"))

    one, other = (exact_dedup.exact_duplicates(docs, size=64, **o).drop("row") for o in ({}, {"route": crowded}))
    assert sorted(map(str, one.collect())) == sorted(map(str, other.collect()))


def test_near_duplicates(docs, none):
    got = similarity_join.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id} == {
        1: (116, 1), 2: (116, 1), 3: (117, 1), 4: (0, 4), 5: (0, 5), 6: (1, 6), 8: (1, 8), 9: (997, 9), 10: (0, 10)
    }
    assert similarity_join.near_duplicates(none).count() == 0
    assert similarity_join.without_near_duplicates(docs).count() == 7


def test_groups_of_edited_copies_equal_brute_force(spark):
    """Copies of a few texts with edits here and there, many of them close to the threshold."""
    rng = np.random.default_rng(3)
    texts = []
    for base in range(3):
        words = [f"b{base}w{i}" for i in range(60)]
        for copy in range(60):
            places = rng.choice(60, copy % 4, replace=False)
            texts.append([f"new{base}_{copy}_{i}" if i in places else w for i, w in enumerate(words)][: 60 - copy % 7])
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    expected = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similarity_join.near_duplicates(rows).collect()}
    assert [got[i] for i in range(len(texts))] == expected and 3 < len(set(expected)) < len(texts)


def test_large_group_of_copies_is_not_compared_pair_by_pair(spark):
    """Made-up postings: 300 connected sets and 100 others share an n-gram, which comes too late in the others."""
    copies = [(7, i, 146, i % 16, i % 16, 0, 0) for i in range(300)]
    others = [(7, 1000 + i, 146, 21, 15, 6, 1000 + i) for i in range(100)]
    # Two sets of different parts that share all their first n-grams.
    pair = [(100 + at, row, 10 + row - 5000, at, 0, at, row) for row in (5000, 5001) for at in range(3)]
    postings = spark.createDataFrame(copies + others + pair, "key long, row long, n int, at int, own int, before int, part long")
    a, b = similarity_join._sides(postings)
    assert a.join(b, similarity_join.PLACE).count() < len(copies)
    assert [tuple(r) for r in similarity_join._candidates(postings).collect()] == [(5000, 5001)]


@pytest.mark.parametrize("text", ["A b C d E f", "a  B c\nd e F ", "x" * 600_000 + " b c d e f", " " * 600_000 + "z", "q r s t u v " * 100_000])
def test_ngrams_of_spaced_and_long_texts(text):
    words = text.lower().split()
    expected = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    assert len(similarity_join.ngrams(text)) == len(expected)
    assert np.array_equal(similarity_join.ngrams(text), similarity_join.ngrams("\t" + text.upper().replace(" ", "  ")))


def test_fingerprints(docs, none):
    got = fingerprints.compare_with_edits(docs).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(ROWS) and by_id[1].fingerprint == by_id[2].fingerprint
    edited = BASE[: len(BASE) - len(BASE) // 2] + "A B"
    assert by_id[1].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert by_id[2].near_next == 1.0 and by_id[3].near_next > 0.8
    assert fingerprints.compare_with_edits(none).count() == 0


def test_fingerprints_estimate_weighted_similarity(spark):
    # Made-up word counts, some words only in one text.
    a, b = Counter({f"w{i}": 1 + i % 5 for i in range(300)}), Counter({f"w{i}": 1 + i % 3 for i in range(60, 340)})
    expected = (a & b).total() / (a | b).total()
    texts = [" ".join(words) for words in (a.elements(), b.elements(), reversed(list(b.elements())))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signed = fingerprints.with_signature(rows, "text", "signature", 1024).orderBy("doc_id").collect()
    first, second, again = (np.array(r.signature) for r in signed)
    assert len(first) == 1024 and abs((first == second).mean() - expected) < 0.06
    assert (again == second).all()


def test_fingerprints_need_no_python_workers(docs, capsys):
    fingerprints.compare_with_edits(docs).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Python" not in plan


def test_mix_meets_targets(docs, none):
    got = mixing.mix(docs, block_words=500).collect()
    assert len(got) == len(ROWS) and all(r.taken <= 3 * r["size"] for r in got)
    taken, target, longest = Counter(), {}, Counter()
    for r in got:
        taken[r.doc.source] += r.taken
        target[r.doc.source] = r.target
        longest[r.doc.source] = max(longest[r.doc.source], r["size"])
        assert r.taken == r["size"] * len(r.copies)
    assert all(abs(taken[s] - t) <= 1 + longest[s] / 2 for s, t in target.items())
    assert mixing.mix(none).count() == 0 and mixing.mixed_documents(docs).columns == docs.columns


def test_mix_takes_whole_texts_and_meets_targets_closely(spark):
    """Made-up texts of three sources, some very long, with line breaks that must stay."""
    rng = np.random.default_rng(8)
    sizes = [int(n) for n in rng.integers(1, 60, 900)] + [4000, 7000, 2500]
    rows = [(i, "\n\n".join(f"t{i}" for _ in range(n)), "abc"[i % 3]) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got, again = (mixing.mixed_documents(docs, block_words=3000, shards=5).collect() for _ in range(2))
    assert got == again and set(map(tuple, got)) <= set(rows)
    taken, size = Counter(), Counter()
    for _, text, source in got:
        taken[source] += len(text.split())
    for _, text, source in rows:
        size[source] += len(text.split())
    for source, target in zip("abc", mixing.source_targets([size[s] for s in "abc"])):
        assert abs(taken[source] - target) <= 30  # half of an ordinary text
    assert max(Counter(r.doc_id for r in got).values()) <= 3


def test_targets_respect_sizes():
    assert mixing.source_targets([100, 100, 100]) == [187.5, 75.0, 37.5]
    assert mixing.source_targets([10, 100, 0]) == [30.0, 80.0, 0.0]
    assert [sum(q) for q in zip(*mixing.split_quotas([7, 0, 5], 4))] == [7, 0, 5]


def test_packing(docs, none):
    path = tokenizer_path("word_bpe_49k.json")
    got = packing.pack_documents(docs, path).orderBy("sequence_id", "offset").collect()
    end = {}
    for r in got:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 4096 and len(end) == -(-sum(end.values()) // 4096)
    assert packing.pack_documents(none, path).count() == 0


@pytest.mark.parametrize("low, high", [(2100, 4000), (1, 4096), (900, 1500)])
def test_packing_in_many_buckets_keeps_groups_small(spark, monkeypatch, low, high):
    """Made-up lengths, among them such that no two fit together."""
    lengths = np.random.default_rng(low).integers(low, high + 1, 6000).tolist()
    waiting = []
    monkeypatch.setattr(packing, "staged", lambda df, name, write=packing.staged: waiting.append(write(df, name)) or waiting[-1])
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    got = packing.pack(items, bucket_items=100).orderBy("sequence_id", "offset").collect()
    assert sorted((r.item, r.length) for r in got) == list(enumerate(lengths))
    end = {}
    for r in got:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    together = len({place for place, _ in packing.best_fit(lengths, 4096)})
    assert max(end.values()) <= 4096 and len(end) <= 1.05 * together  # buckets of 100 leave some room
    assert len(waiting) == 3
    for result in waiting[:-1]:
        groups = result.where("not __full").groupBy("__bucket").agg(F.count_distinct("__bin").alias("n"))
        assert groups.agg(F.max("n")).first()[0] <= packing.MERGED_BUCKETS + 1


def test_shards_keep_their_limit(docs, none):
    got = sharding.shards(docs, limit=2000).collect()
    sizes, rows = Counter(), Counter()
    for r in got:
        sizes[r.shard, r.volume] += r.n_bytes
        rows[r.shard, r.volume] += 1
    assert len(got) == len(ROWS) and all(n <= 2000 or rows[s] == 1 for s, n in sizes.items())
    assert sharding.shards(none).count() == 0


def test_written_shards_hold_all_documents(spark, docs, none, tmp_path):
    clashing = docs.withColumnsRenamed({"row": "shard", "size": "volume"}).repartition(3)
    for limit in (2000, 10**9):
        sharding.write_shards(clashing, f"{tmp_path}/{limit}", limit=limit)
        read = sharding.read_shards(spark, f"{tmp_path}/{limit}", clashing.schema)
        assert Counter(map(tuple, read.drop("__shard").collect())) == Counter(ROWS)
        placed = sharding.placed_documents(read).collect()
        sizes, rows = Counter(), Counter()
        for r in placed:
            sizes[r.shard, r.volume] += r.n_bytes
            rows[r.shard, r.volume] += 1
        assert all(r.shard_bytes == sizes[r.shard, r.volume] for r in placed)
        assert all(n <= limit or rows[s] == 1 for s, n in sizes.items()) and (len(sizes) == 1) == (limit == 10**9)
    sharding.write_shards(none, f"{tmp_path}/none")
    assert sharding.read_shards(spark, f"{tmp_path}/none", none.schema).count() == 0


def test_token_counts_and_files_agree_with_the_tokenizer(spark, docs, none, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = sorted(len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in ROWS)
    counts = token_counts.token_counts(docs, path, chunk_bytes=100)
    assert sorted(r.n_tokens for r in counts.collect()) == want
    token_files.write_token_files(docs, f"{tmp_path}/files", path)
    read = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert sorted(r.n_tokens - 1 for r in read) == want and [r.doc_id for r in read] == [None, 1, 2, 3, 4, 5, 6, 6, 8, 9, 10]
    ids = tokenizer.encode(BASE, add_special_tokens=False).ids + [2]
    assert read[1].ids == np.array(ids, "<u4").tobytes()
    assert token_counts.token_counts(none, path).count() == 0
    token_files.write_token_files(none, f"{tmp_path}/none", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_long_texts_are_counted_in_pairs_of_chunks(spark, monkeypatch):
    """Made-up texts with few or no ASCII characters, rare white space and words that never end."""
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    texts = [
        "город и река " * 90, "山川河流。春夏秋冬，東西南北、" * 60, "\u3000一\u3000 二\u00a0 \u2003\n三" * 80, "река\u00a0 \u1680 мост\u0085 x" * 70,
        "q" * 3000, "né à " * 300 + "y" * 500, "😀 😀\u200a 👍🏽 " * 80, "a <|endoftext|> b" * 90, "", None, "short",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    rounds = []
    monkeypatch.setattr(token_counts, "_halved", lambda maps, path, halve=token_counts._halved: rounds.append(1) or halve(maps, path))
    for chunk_bytes in (64, 101):
        got = token_counts.token_counts(rows, path, chunk_bytes=chunk_bytes).collect()
        assert {r.doc_id: r.n_tokens for r in got} == want
    assert 10 <= len(rounds) <= 14  # each halves the chunks of the longest text


def test_repeated_passages(docs, none):
    texts = [(r[1] or "").encode() for r in ROWS]
    starts = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - 199):
            if starts[t[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        want[bytes(b for b, c in zip(t, covered) if not c)] += 1
    got = repeated_passages.without_repeated_passages(docs).collect()
    assert Counter(bytes(r.kept) for r in got) == want
    assert repeated_passages.without_repeated_passages(none).count() == 0


def test_a_phrase_in_many_different_texts_is_divided(spark, monkeypatch):
    """Made-up texts around one phrase, some of which share more than the phrase."""
    rng = np.random.default_rng(5)
    phrase = bytes(rng.integers(97, 123, 190, np.uint8))
    ends = [bytes(rng.integers(97, 123, 260, np.uint8)) for _ in range(300)]
    texts = [ends[i] + phrase + ends[-i - 1 if i % 3 else i // 30] for i in range(150)]
    texts += [t[-rest:] for t, rest in zip(texts, range(200, 410, 7))]
    starts = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = {(n, i) for n, t in enumerate(texts) for i in range(len(t) - 199) if starts[t[i : i + 200]] > 1}
    sizes = []
    monkeypatch.setattr(repeated_passages, "_repeats", lambda s, n, solve=repeated_passages._repeats: sizes.append(largest_group(s)) or solve(s, n))
    rows = spark.createDataFrame([(n, t.decode()) for n, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    names = {r.row: r.doc_id for r in rows.select(repeated_passages.row_key(rows).alias("row"), "doc_id").collect()}
    got = repeated_passages.repeated_passages(rows, shard_bytes=9000).collect()
    assert {(names[r.row], i) for r in got for i in range(r.low, r.high + 1)} == want and want
    assert len(sizes) > 2 and max(sizes) <= 9000


def largest_group(stretches):
    """Bytes of different stretches under the key that has most."""
    sizes = stretches.select("key", "bytes").distinct().groupBy("key").agg(F.sum(F.octet_length("bytes")).alias("n"))
    return sizes.agg(F.max("n")).first()[0] or 0


def test_suffix_array_of_repetitive_text():
    text = b"abracadabra" * 9 + b"\0"
    order = suffix_arrays.suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_toxicity(spark, none):
    scorer = toxicity.Scorer(toxicity.Lexicon((("idiot", 5.0), ("trash", 5.0), ("moron*", 5.0))))
    # Made-up insults, some in disguise.
    assert all(scorer.score(t) > 0.5 for t in ("an id1ot", "аn іdiоt", "moronic", "TRASH!"))
    assert all(scorer.score(t) < 0.5 for t in ("the trash can", "idiotype", "", None))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(none, labels).columns == none.columns


def test_lexicon_from_few_labels_and_many_copies(spark):
    """Made-up texts with a made-up insult in every toxic one; one clean text fills most of the table."""
    rng = np.random.default_rng(2)
    rows = [(" ".join("zorbnik" if n % 2 and i % 10 == 5 else f"w{rng.integers(400)}" for i in range(40)), n % 2) for n in range(16)]
    lowest = spark.createDataFrame([(f"copy {i}",) for i in range(200)], "text string").orderBy(F.xxhash64("text")).first()[0]
    labelled = spark.createDataFrame(rows + [(lowest, 0)] * 100, "text string, toxic int")
    score = toxicity.Scorer(toxicity.learn_lexicon(labelled, rows=20)).score
    assert score("what a zorbnik") > 0.5 > score("what a day")


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.with_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    right = scored.join(labels, "doc_id").where("held_out").select(F.avg((F.col("predicted") == F.col("toxic")).cast("double")))
    assert right.first()[0] > 0.97


def test_next_document_with_ids_over_all_64_bits(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "NEIGHBOURS", 20)
    rng = np.random.default_rng(4)
    for ids in (rng.integers(-(2**63), 2**63 - 1, 400), [*range(300), 2**63 - 1], [-(2**63), 2**63 - 1]):
        ids = sorted({int(i) for i in ids}, reverse=True)
        rows = fingerprints.with_next(spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string"))
        got = {r.doc_id: r.next_text for r in rows.where("not guest").collect()}
        assert got == {i: f"text {n}" for i, n in zip(ids, [*ids[1:], ids[0]])}


@pytest.mark.parametrize(("name", "keeps_spaces"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_new_plain_words_skip_the_search_for_word_ends(monkeypatch, name, keeps_spaces):
    from tokenizers import Tokenizer

    path = tokenizer_path(name)
    # Made-up words, more than are remembered.
    words = ["".join(chr(97 + (7 * i + i * i * n) % 26) for n in range(3 + i % 9)) for i in range(400)]
    words += [w.title() + mark for w, mark in zip(words, [",", ".", "?!", "...", "é", "ß", "ÀÉ;"] * 40)] + ["don't", "x1", "İz", "Σας", "e\u0301a"]
    text = " ".join(words + words[::-1])
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    monkeypatch.setattr(tokens, "RECENT", 20)
    encoder, searched = tokens.Encoder(path, keeps_spaces), []
    monkeypatch.setattr(tokens._Pieces, "_encoded", lambda self, text, encoded=tokens._Pieces._encoded: searched.append(text) or encoded(self, text))
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want
    assert len(searched) < 20


def test_rare_ngrams_take_one_row_for_each_class(spark):
    """Made-up postings: 500 n-grams, each shared by two sets of different parts."""
    rows = [(key, 2 * key + i, 100 + i, 3, 0, 3, 2 * key + i) for key in range(500) for i in range(2)]
    postings = spark.createDataFrame(rows, "key long, row long, n int, at int, own int, before int, part long")
    assert [side.count() for side in similarity_join._sides(postings)] == [len(rows)] * 2


def test_parities_bound_the_difference_of_sets(spark):
    """Made-up sets of hashes whose sizes lie on both sides of a power of two."""
    random = np.random.default_rng(3)
    grams = random.integers(0, 2**64, 1100, np.uint64)
    for a, b in [(grams[:1000], grams[50:1100]), (grams[:1050], grams[50:1000]), (grams[:60], grams[:64]), (grams[:5], grams[:5])]:
        odd = spark.createDataFrame([(similarity_join._parities(a).tolist(), similarity_join._parities(b).tolist())], "a array<long>, b array<long>")
        sides = similarity_join._folded(F.col("a"), F.col("b")), similarity_join._folded(F.col("b"), F.col("a"))
        x, y = odd.select(*sides).first()
        differing = sum(((i ^ j) & (2**64 - 1)).bit_count() for i, j in zip(x, y, strict=True))
        exact = len(np.setxor1d(a, b))
        assert exact / 2 <= differing <= exact


def test_marks_after_words_are_encoded_once(monkeypatch):
    """Made-up words with marks, odd white space and null characters."""
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    words = ["".join(chr(97 + (7 * i + i * i * n) % 26) for n in range(3 + i % 9)) for i in range(300)]
    text = " ".join(w + mark for w, mark in zip(words, [",", ".", "%%%", ".***", "$$$"] * 60)) + " end"
    encoder, searched = tokens.Encoder(path, True), []
    monkeypatch.setattr(tokens._Pieces, "_encoded", lambda self, text, encoded=tokens._Pieces._encoded: searched.append(text) or encoded(self, text))
    tokenizer = Tokenizer.from_file(path)
    odd = ["a, b.\nc,\n\nd.  e, ", "a., b,. c", "x\0, y, \0. z", "a,\tb. c", ", a", "a_, b's, c", "a<|endoftext|>, b.", "é, ß. \n", "a,\n", "1, 2. ١, b"]
    for made in [text, *odd]:
        assert np.frombuffer(encoder.encode(made), "<u4").tolist() == tokenizer.encode(made, add_special_tokens=False).ids
        if made is text:
            assert len(searched) < 20 and not any(piece[-1] in ",." for piece in encoder.inner if piece[0] != "\0")
