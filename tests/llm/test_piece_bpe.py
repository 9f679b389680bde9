"""SentencePiece ids and texts against the sentencepiece library, over made-up texts."""

import hashlib
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from spikewatch.llm import piece_bpe

PARTS = [
    "a", "the", "ing", " ", "   ", "\n", "\t", "\r\n", "\0", "▁", "é", "\U0001f600", "ﬁ", "１", "12", "中文", " ", "﻿", "<s>", "<0x0A>", "<unk>",
    "é", "-", "'s", "�", "한", "=====", " ,", "internationalisation",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_bpe.default_path())


def made_up_texts():
    pick = random.Random(3)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randrange(16))) for _ in range(3000)]
    return [None, "", " ", "x" * 5000, "word " * 4000, "ab" * 13, "ab" * 12, *texts]


def test_ids_and_texts_equal_the_librarys(spark, library):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)] + [(0, "twice", "")], "doc_id long, text string, ids string")
    encoded = piece_bpe.encode(docs.where("doc_id > 0 or text is null"))
    got = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    back = {r["doc_id"]: r["text"] for r in piece_bpe.decode(encoded).collect()}
    digests = {(r["doc_id"], r["n_tokens"]): (r["ids_sha256"], r["decoded_sha256"]) for r in piece_bpe.round_trip(docs).collect()}
    for i, text in [*enumerate(texts), (0, "twice")]:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        if text != "twice":
            assert got[i] == ids, text
            assert back[i] == library.decode(ids), text
        packed = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert digests[i, len(ids)] == (packed, hashlib.sha256(library.decode(ids).encode()).hexdigest())
    assert piece_bpe.round_trip(docs.limit(0)).count() == 0


def test_ids_cut_inside_a_character_decode_like_the_librarys(library):
    pieces = piece_bpe.vocabulary(piece_bpe.default_path())
    ids = library.encode("a \U0001f9ff b")
    cut = [i for i in ids if not library.is_byte(i)] + [i for i in ids if library.is_byte(i)][:2]
    assert pieces.decode(ids) == library.decode(ids)
    assert "�" in pieces.decode(cut)


def test_a_difference_from_the_library_ends_the_job():
    pieces = piece_bpe.PieceBpe(piece_bpe.default_path())
    pieces.ranks[:-1] = pieces.ranks[:-1].max() - pieces.ranks[:-1]
    with pytest.raises(ValueError, match="sentencepiece library gives"):
        pieces.encode("misunderstandings")


def test_long_and_short_runs_merge_alike():
    pieces = piece_bpe.vocabulary(piece_bpe.default_path())
    runs = ["▁" + r for r in ("internationally", "aaaaaaaaaaaaaaa", "qzxjkvbnmwrtpls", "ééééééééééééééé")]
    assert pieces.merge_short(runs) == list(map(pieces.merge_long, runs))


def test_unknown_characters_need_no_second_merge(library, monkeypatch):
    pieces = piece_bpe.vocabulary(piece_bpe.default_path())
    monkeypatch.delattr(piece_bpe.PieceBpe, "merge_long")
    runs = ["▁the\U0001f9ffing", "▁\U0001f9ff\U0001f9fethe", "▁internat"]
    assert pieces.merge_short([runs[0]]) + pieces.merge_short([runs[1]]) + pieces.merge_short([runs[2]]) == library.encode([r[1:] for r in runs])
