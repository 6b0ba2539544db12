"""Encoding equals the tokenizers library; packing keeps every id once."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.bpe import ByteBpe, encode_documents
from tillroll.llm.packing import Packer, Piece, pack, pack_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="TOKENIZER_DIR names no vocabulary")

# Made-up texts with odd white space, scripts, a special token and long runs.
TEXTS = ["", None, "Hello  world's\t\n end ", "é中文😀 ñ\x1c\x85 1234٣² <|endoftext|> x", "ab" * 900, " " * 700, "the cat sat " * 400]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_random_texts_match_library(library):
    with open(PATH, encoding="utf-8") as f:
        own = ByteBpe(f.read())
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices("abc the 'st'll\t\n\x1c\x85é中😀1²<|endoftext|>-", k=rng.randint(0, 80)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_cuts_never_split_a_token():
    with open(PATH, encoding="utf-8") as f:
        own = ByteBpe(f.read())
    assert not any(own.forced(np.frombuffer(t, np.uint8))[1:].any() for t in own.token_bytes.values())
    assert own.forced(np.frombuffer(b"a\xff\xff", np.uint8)).all()


def test_encode_documents(documents, library):
    rows = {r.doc_id: r for r in encode_documents(documents(enumerate(TEXTS)), PATH, with_ids=True).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i].ids == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(rows[i].ids)
    assert encode_documents(documents([]), PATH).count() == 0


def _check(rows, ids_of, limit, segments):
    at, in_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        at[r[0]].append(r)
        in_sequence[r[5]].append(r)
    assert set(at) == set(ids_of)
    for doc, ids in ids_of.items():
        end = 0
        for r in sorted(at[doc], key=lambda r: r[1]):
            assert r[1] == end and r[4] == len(ids)
            end += r[2]
            assert r[3] == zlib.crc32(np.array(ids[r[1] : end], "<u4").tobytes())
        assert end == len(ids)
    padding = 0
    for pieces in in_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r[6]):
            assert r[6] == end
            end += r[2]
        assert end <= limit and len(pieces) <= segments
        padding += 0 if end & (end - 1) == 0 else limit - end
    return padding


def test_pack_documents(documents, library):
    texts = TEXTS + [f"number {i} " * (i % 50) for i in range(300)]
    rows = [tuple(r) for r in pack_documents(documents(enumerate(texts)), PATH).collect()]
    ids_of = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert _check(rows, ids_of, 1024, 64) == 0
    assert pack_documents(documents([]), PATH).count() == 0


def test_short_texts_need_no_padding():
    docs = {i: np.arange(3, dtype=np.uint32) for i in range(20_000)}
    rows = list(pack((Piece(i, 0, a, len(a), 0) for i, a in docs.items()), Packer(1024, 64, 1024), 0))
    assert _check(rows, docs, 1024, 64) == 0


def test_loss_and_segment_limits_hold():
    rng = np.random.default_rng(3)
    docs = {i: np.arange(n, dtype=np.uint32) for i, n in enumerate(rng.integers(1, 300, 2000))}
    packer = Packer(max_tokens=128, max_segments=3, max_loss=70)
    rows = list(pack((Piece(i, 0, a, len(a), len(a) // 2) for i, a in docs.items()), packer, 0))
    _check(rows, docs, 128, 3)
    loss = defaultdict(int)
    for r in rows:
        loss[r[5]] += r[7]
    assert max(loss.values()) <= 70
