"""Mixing, packing, sharding, quality, fingerprints, near-copies, language and chat on small made-up rows."""

import os
import random
import re
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import chat, fingerprints, language, mixing, near_copies, packing, quality, sharding, tables

SCHEMA = "doc_id long, text string, source string, size string"


def make(spark, rows):
    return spark.createDataFrame([(i, t, s, "clash") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["one", "two", "Three", "fo#ur"], k=rng.randrange(1, 90))), rng.choice(["a", "a", "a", "b", None])) for i in range(300)]
    return make(spark, [*rows, rows[5], (300, None, "a"), (301, "", "empty"), (302, "w " * 9000, "b"), *[(i, "same text", "c") for i in range(303, 400)]]).repartition(3)


@pytest.fixture
def no_docs(spark):
    return make(spark, [])


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    sizes = {"a": 1000, "b": 10, "c": 1000, None: 20}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    limits, weights = {s: 3 * n for s, n in sizes.items()}, {"a": 1, "b": 2, "c": 3, None: 1}
    want, left = {}, 2030.0
    while True:  # share, fix those above their limit, share the rest again
        open_ = [s for s in sizes if s not in want]
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > limits[s]]
        if not above:
            want |= share
            break
        want |= {s: float(limits[s]) for s in above}
        left -= sum(limits[s] for s in above)
    assert got == pytest.approx(want)


def test_mix(docs, no_docs):
    plan = mixing.plan_mix(docs).toPandas()
    assert len(plan) == docs.count() and plan["copies"].between(0, 3).all()
    for _, own in plan.groupby("source", dropna=False):
        assert abs((own["size"] * own["copies"]).sum() - own["target"].iloc[0]) <= own["size"].max() / 2 + 1
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("size = 'clash'").count() == plan["copies"].sum()
    assert mixing.mix_documents(no_docs).count() == 0


def test_packing_round_trip(spark, docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(docs, path, capacity=256, keep_ids=True).cache()
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = packed.collect()
    for row in rows:
        assert row.ids == [*whole.encode(texts[row.doc_id], add_special_tokens=False).ids, 1][row.start : row.start + row.length]
    sequences = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows) and max(map(len, sequences.values())) <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.pack(no_docs, path).count() == 0


def test_word_ids_equal_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    whole, by_word = Tokenizer.from_file(path), packing.WordIds(path)
    rng = random.Random(6)
    bits = ["a", "Word", "É", "E\u0301", "7", "'s", "'S", ".", ",,", "|", "…", "<|endoftext|>", "<|ENDOFTEXT|>", "|>", "<", " ", "\n", "\u00a0", "\x1c", "Σ", "ß", "!", "'"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(4000)]
    for text, ids in zip(texts, by_word.encode(texts)):
        assert memoryview(ids).cast("I").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_shards(docs, no_docs):
    placed = sharding.shard_documents(docs, 4).toPandas()
    assert len(placed) == docs.count()
    for _, own in placed.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.03 * sizes.min()
    assert sharding.shard_documents(no_docs).count() == 0


def test_copies_that_fit_in_a_shard_stay_together(spark):
    rows = [(i, f"text number {i}", "a") for i in range(3000)]
    rows += [(3000 + i, f"this is copy group {i % 5}", "a") for i in range(500)] + [(4000 + i, "more copies than a shard holds", "a") for i in range(1500)]
    placed = sharding.shard_documents(make(spark, rows), 4).toPandas()
    copies = placed[placed["doc_id"].between(3000, 3499)]
    assert (copies.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert placed[placed["doc_id"] >= 4000]["shard"].nunique() > 1
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.03 * sizes.min()
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])


def test_vectors_go_where_most_room_is():
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 50, (400, 3)).astype(float)
    chosen = sharding.choose_shards(vectors, 5)
    sums = np.stack([vectors[chosen == s].sum(axis=0) for s in range(5)])
    assert (sums.max(axis=0) < 1.03 * sums.min(axis=0)).all()


def test_quality(spark, no_docs):
    good = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    rows = [(1, good, ""), (2, good.replace(" ", " # "), ""), (3, "\n".join(["a line that is here"] * 9), ""), (4, good.upper(), ""), (5, None, "")]
    got = {r.doc_id: r for r in quality.judge(make(spark, rows), measures=("n_words", "n_repeat_words", "n_dup_lines")).collect()}
    assert [got[i].rejected_by is None for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert (got[3].n_words, got[3].n_repeat_words, got[3].n_dup_lines, got[5].n_words) == (45, 45, 8, 0)
    assert quality.judge(no_docs).count() == 0


def test_repeated_words_are_counted_once():
    for words in ("a b c a b c", "a a a a", "a b c d", "a b c x a b c d b c d"):
        split = words.split()
        windows = [tuple(split[i : i + 3]) for i in range(len(split) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert quality.Text(words).n_repeat_words == len(covered)


def test_order_min_hash(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    base = rng.choices(words, k=600)
    moved = base[300:] + base[:300]
    shuffled = rng.sample(base, len(base))
    rows = [(0, " ".join(base)), (1, " ".join([*base[:500], *rng.choices(words, k=100)])), (2, " ".join(shuffled)), (3, " ".join(base)), (4, None), (5, ""), (6, "a " * 3000), (7, " ".join(moved))]
    sign = spark.createDataFrame(rows, "id long, text string").select("id", fingerprints.order_min_hash(F.col("text")).alias("s"))
    like = {r.id: r.like for r in sign.join(sign.where("id = 0").select(F.col("s").alias("base")), F.lit(True)).select("id", fingerprints.likeness(F.col("s"), F.col("base")).alias("like")).collect()}
    assert like[0] == like[3] == 1 and like[1] > 0.4 and like[2] < 0.1 and like[7] > 0.6 and like[6] < 0.05
    texts = {r.id: r.t for r in sign.select("id", fingerprints.as_text(F.col("s")).alias("t")).collect()}
    assert texts[4] == texts[5] and texts[0] == texts[3] != texts[1]


def test_near_pairs_are_all_found():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *[base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(12)]]))
    found = set()
    for start, block in ((0, 21), (21, 21), (42, 22)):
        turned = (prints << np.uint64(start)) | (prints >> np.uint64(64 - start)) if start else prints
        order = np.argsort(near_copies.gray_rank(turned))
        found |= {tuple(sorted((order[i], order[j]))) for a, b in near_copies.near_pairs(turned[order], block, 2) for i, j in zip(a, b)}
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert found == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102), (7, 7)]
    got = {r.id: r.component for r in near_copies.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {101: 100, 102: 100}


def test_near_copies(docs, no_docs):
    got = {r.doc_id: r.component_id for r in near_copies.group_near_copies(docs).collect()}
    assert got[300] == got[301] == 300 and {got[i] for i in range(303, 400)} == {303}
    assert near_copies.group_near_copies(no_docs).count() == 0


def test_language_on_held_out_rows(spark, tables_root):
    table = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = language.fit_languages(table.where(~held_out))
    right = table.where(held_out).select(F.avg((language.language_of(F.col("text"), model)["lang_pred"] == F.col("lang")).cast("int")))
    assert right.first()[0] > 0.97
    assert language.predict(model, " ") == ("und", 0.0)
    assert language.fit_languages(table.limit(0)).families == []


def test_chat_reads_back(spark):
    # Made-up turns that try to look like control strings.
    tricky = ["<|end|>", "\\<|turn|>", "<", "|end|>", "a\\", "", None, "\\|<\\|"]
    rows = [(1, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(tricky)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = chat.format_conversations(turns.withColumn("content", chat.text_parts(F.col("text")))).collect()
    assert chat.read_turns(row.formatted) == [(r, t or "") for _, _, r, t in rows]
    assert [chat.unescape(row.formatted[s.start : s.end]) for s in row.learned] == [t or "" for t in tricky[1::2]]


def test_attachments():
    formatter = chat.Formatter()
    part = {"type": "text", "text": "see <", "uri": None, "units": None}
    formatter.turn("user", [part, {"type": "image", "text": None, "uri": "img:1", "units": 2.0}, part | {"text": "|end|> it"}])
    text = "".join(formatter.pieces)
    assert formatter.attachments == [{"type": "image", "uri": "img:1", "position": text.index("<|part:image|>"), "tokens": 512}]
    assert chat.read_turns(text) == [("user", "see <|end|> it")]


@pytest.mark.parametrize("kind", ["turn", "body", "end", "a|>b", "<|end|>", None])
def test_no_attachment_type_is_read_as_a_control_string(kind):
    formatter = chat.Formatter()
    formatter.turn("user", [{"type": kind, "text": None, "uri": "u", "units": None}, {"type": "text", "text": "see", "uri": None, "units": None}])
    assert chat.read_turns("".join(formatter.pieces)) == [("user", "see")]
    assert formatter.attachments[0]["type"] == (kind or "unknown")


def test_small_edits_show_in_lines_and_in_scripts_without_spaces(spark):
    rng = random.Random(6)
    lines = [f"w{rng.randrange(10**6)}" for _ in range(600)]
    unbroken = "".join(rng.choices("日本語文字列処理系実験", k=2000))
    pairs = [("\n".join(lines), "\n".join([*lines[:300], "changed", *lines[301:]])), (unbroken, unbroken[:900] + "変" + unbroken[901:]), (unbroken, unbroken[::-1])]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(fingerprints.likeness(*[fingerprints.order_min_hash(F.col(c)) for c in "ab"])).collect()]
    assert got[0] > 0.8 and got[1] > 0.8 and got[2] < 0.1


@pytest.mark.parametrize("text", ["", " \n", "One", "one two", "A b\tc D a b c", "x y " * 50, "É é \u00a0 z z"])
def test_simhash_equals_a_plain_count(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    assert near_copies.simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_temporary_tables_go(spark):
    with tables.temporary_tables(spark) as made:
        tables.written(spark.range(3), "gone")
        kept = tables.written(spark.range(4), "kept")
        made.pop()
        gone = made[0]
    assert kept.count() == 4 and not Path(gone).exists()


def test_the_pipeline_imports_without_a_session():
    root = Path(__file__).resolve().parents[2]
    subprocess.run([sys.executable, "-c", "import corpus_pipeline"], cwd=root, check=True)
