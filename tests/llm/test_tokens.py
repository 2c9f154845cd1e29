import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstream import session
from shopstream.llm import encoding, grammar, packing, token_files
from shopstream.llm.encoding import ID_TYPE, TextEncoder
from shopstream.llm.grammar import compress

ODD_TEXTS = ["", " ", "\n", "a  b\n\nc \t d", " x", "x ", "a\n b", "a \nb", "don't we'll \n x", "İ ΑΣ Σ é́ ab", "x\x1cy z",
             "日本 語 🙂 🙂", "a\r\nb", "Straße, Éte. l'eau", "<|endoftext|> #2", "a" * 5000, "the cat. The cat, the CAT\nthe cat"]
SCHEMA = "doc_id bigint, text string, start string"


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return tokenizer(request.param), TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], request.param), most_words=8)


def same_ids(encoders, texts):
    plain, encoder = encoders
    for text, ids in zip(texts, encoder.encode_all(pa.array(texts, pa.string())), strict=True):
        assert np.frombuffer(ids, ID_TYPE).tolist() == plain.encode(text or "", add_special_tokens=False).ids, text
        assert encoder.encode(text) == ids


def test_encoder_equals_the_tokenizer(encoders, monkeypatch):
    same_ids(encoders, [*ODD_TEXTS, None, "a<|endoftext|>b c<|endoftext|> d\n<|endoftext|>", *ODD_TEXTS[::-1]])
    monkeypatch.setattr(encoding, "BATCH_BYTES", 10)
    same_ids(encoders, ODD_TEXTS)
    assert encoders[1].encode(None) == b""


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB é.'\n\t\x85\xa0\u2003\u3000“日1 "), max_size=12), min_size=1, max_size=4))
def test_white_space_of_all_kinds(encoders, texts):
    same_ids(encoders, texts)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(st.sampled_from("asTBéÀ×÷'-.,<|>_1\u0301\u0338日 \n"), max_size=12), min_size=1, max_size=4))
def test_signs_beside_letters(encoders, texts):
    same_ids(encoders, [*texts, "a<|endoftext|>b, it's 'twas l'eau-de-vie. (É) x<|endoftext|>."])


def test_a_word_is_encoded_once_whatever_signs_follow():
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode(" ".join(f"w{a}{sign}" for a in "abcdefghij" for sign in (".", ",", ";", "!", "-é", ")")))
    assert len(encoder._words.newer) <= 20


def test_special_names_as_plain_text():
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert np.frombuffer(TextEncoder(name).encode("<|endoftext|>"), ID_TYPE).tolist() == [50256]
    assert len(TextEncoder(name, special_names=False).encode("<|endoftext|>")) == 7 * ID_TYPE.itemsize


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_merged_together(file, monkeypatch):
    name = os.path.join(os.environ["TOKENIZER_DIR"], file)
    words = [f"{a}{b}{end}" for a in ("Ab", "çe", "x") for b in "abcdefghij" for end in ("", ".", "###", "<|>", "?!,")]
    same_ids((tokenizer(file), TextEncoder(name)), [" ".join(words), "\n".join(words)])
    alone = []
    monkeypatch.setattr(encoding._WordIds, "_encoded", lambda self, text, f=encoding._WordIds._encoded: (alone.append(text), f(self, text))[1])
    encoder = TextEncoder(name)
    encoder.encode(" ".join(words))
    assert len(alone) <= 10


def test_pairs_that_share_a_slot_are_found(monkeypatch):
    monkeypatch.setattr(grammar, "_SLOT_BITS", 2)
    wanted, pairs = np.arange(0, 60, 3, dtype=np.uint64), np.arange(70, dtype=np.uint64)
    found, place = grammar._places(wanted, pairs)
    assert found.tolist() == list(range(0, 60, 3)) and place.tolist() == list(range(20))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=60), min_size=1, max_size=8))
def test_grammar_round_trip_and_random_access(documents):
    ids = np.array([i for d in documents for i in d], np.uint32)
    found = compress(ids, np.array([len(d) for d in documents]), least_count=2)
    assert found.expand(found.symbols).tolist() == ids.tolist()
    assert [found.document(i).tolist() for i in range(len(documents))] == documents
    assert (found.expanded_lengths(found.symbols).sum()) == len(ids)


def test_grammar_compresses_repetition():
    assert len(compress(np.tile(np.arange(8, dtype=np.uint32), 4000), np.array([32_000])).symbols) < 8_000


def test_token_files(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS * 3)] + [(None, "no id", None), (3, None, None), (3, "again", None)]
    path = session.new_run_dir(spark, "test_tokens")
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), path, tokenizer_file=name, end_id=2,
                                  tokens_per_shard=50, bytes_per_task=4000)
    found = token_files.token_digests(token_files.read_token_files(spark, path)).orderBy("start").toPandas()
    assert found["doc_id"].fillna(-1).is_monotonic_increasing
    assert (found["start"] == found["n_tokens"].cumsum() - found["n_tokens"]).all()
    plain = tokenizer("byte_bpe_50k.json")
    wanted = sorted((i if i is not None else -1, zlib.crc32(np.array(
        plain.encode(t or "", add_special_tokens=False).ids + [2], ID_TYPE).tobytes())) for i, t, _ in rows)
    assert sorted(zip(found["doc_id"].fillna(-1).astype(int), found["ids_crc32"])) == wanted


def test_empty_token_files(spark):
    path = session.new_run_dir(spark, "test_tokens")
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), path, tokenizer_file=name, end_id=2)
    assert token_files.token_digests(token_files.read_token_files(spark, path)).count() == 0


def check_packed(found, length):
    found = found.sort_values(["sequence_id", "offset"])
    same = found["sequence_id"].eq(found["sequence_id"].shift())
    gapless = (found["offset"].shift() + found["length"].shift()).where(same, 0)
    assert (found["offset"] == gapless).all()
    assert (found["offset"] + found["length"]).max() <= length


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30), max_size=20))
def test_plan_places_every_piece_once(histogram):
    ranks, room = {}, {}
    for length, low, high, first, copies, offset in packing.packing_plan(histogram, 64, unit=4):
        assert ranks.get(length, 0) == low
        ranks[length] = high
        for sequence in range((high - low) // copies):
            room[first + sequence] = room.get(first + sequence, 0) + copies * length
    assert ranks == histogram
    assert all(used <= 64 for used in room.values())


def test_plan_is_close_to_the_lower_bound():
    draw = np.random.default_rng(0)
    lengths, counts = np.unique(draw.integers(200, 3000, 20_000), return_counts=True)
    plan = packing.packing_plan(dict(zip(lengths.tolist(), counts.tolist())), 4096)
    sequences = max(first + (high - low) // copies for _, low, high, first, copies, _ in plan)
    assert sequences <= 1.03 * (lengths * counts).sum() / 4096


def test_sequences_follow_the_order_of_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_BLOCK", 100)
    draw = np.random.default_rng(4)
    rows = [(int(i), 0, 0, int(n), 0, float(at)) for i, (n, at) in enumerate(zip(draw.choice([8, 16, 40], 600), draw.permutation(600)))]
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, place double")
    found = packing.pack_pieces(pieces, 64).toPandas()
    check_packed(found, 64)
    assert found["sequence_id"].nunique() == packing.pack_pieces(pieces.drop("place"), 64).toPandas()["sequence_id"].nunique()
    found["place"] = found["doc_id"].map({r[0]: r[5] for r in rows})
    assert found.groupby("sequence_id")["place"].mean().is_monotonic_increasing
    assert found["sequence_id"].corr(found["place"]) > 0.5


def test_pack(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS * 2)] + [(None, None, None), (0, "twice", None), (0, "twice", None)]
    name = packing.tokenizer_path()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = packing.pack(docs, tokenizer_file=name, end_id=1, sequence_length=64).toPandas()
    check_packed(found, 64)
    plain = tokenizer("word_bpe_49k.json")
    wanted = [len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows]
    assert found["length"].sum() == sum(wanted)
    assert len(found) == sum(-(-n // 64) for n in wanted)
    assert packing.pack(docs.limit(0), tokenizer_file=name).count() == 0
