"""Token alignment against a plain comparison of byte ranges. All texts are made up for the tests."""

import functools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shardloom.llm.alignment import Fragment, Tokens, align_tokens, count_links
from shardloom.llm.tokens import TextEncoder

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    rng = random.Random(3)
    parts = ["the", " ", "  ", "\n", "\n\n", "é", "ß", "中文", "\u00a0", "1234", "it's", ",", "<|endoftext|>", "</s>", "🎉", "token", " of", "\t", "ab"]
    found = [None, "", " ", "a", "   ", "a ", "x\u2581y", "\u2581", "\0", "\u2581 and more", "no" * 700, "中" * 300 + "文、" * 300]
    found += ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(60)]
    return found + ["".join(rng.choices(parts, k=2000)), " ".join(rng.choices(["the", "old", "mill,"], k=5000))]


def ranges(tokens):
    at = 0
    for i, token in tokens:
        yield i, at, at + len(token)
        at += len(token)


def plain_alignment(text, bpe, pieces):
    """Groups and links by comparing every token of one side with its neighbours on the other."""
    whole = (" " + (text or "")).encode()
    a = list(ranges((i, bpe.bytes[i]) for i in bpe.encode(" " + (text or ""))))
    b = list(ranges((i, pieces.bytes[i]) for i in pieces.encode(text or "")))
    if not text or any(b"".join(side.bytes[t[0]] for t in found) != whole for side, found in ((bpe, a), (pieces, b))):
        return "", Counter(), 0, 0, 0
    groups, links = [], Counter()
    ends = sorted({t[2] for t in a} & {t[2] for t in b})
    for start, end in zip([0, *ends], ends):
        mine, other = ([t for t in side if start <= t[1] < end] for side in (a, b))
        groups.append(",".join(str(t[0]) for t in mine) + "|" + ",".join(str(t[0]) for t in other))
        links.update((x[0], y[0]) for x in mine for y in other if x[1] < y[2] and y[1] < x[2])
    return ";".join(groups), links, len(a), len(b), len(groups)


class Plain:
    def __init__(self, encode, token_bytes):
        self.encode, self.bytes = encode, token_bytes


@pytest.fixture(scope="module")
def sides():
    encoder = TextEncoder(BPE, plain_markers=True)
    model = SentencePieceProcessor(model_file=PIECES)
    pieces = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("\u2581", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return Plain(lambda t: encoder.tokenizer.encode(t, add_special_tokens=False).ids, encoder.token_bytes()), Plain(model.encode, pieces)


@pytest.mark.parametrize("chunk_bytes", [1 << 16, 300])
def test_alignment_equals_a_comparison_of_byte_ranges(spark, sides, chunk_bytes):
    rows = [(i, t, "extra") for i, t in enumerate(texts())] + [(None, "the old mill", "extra"), (12, "the old mill", "extra")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_a string").repartition(3)
    aligned = align_tokens(docs, BPE, PIECES, chunk_bytes)
    found = {(r["doc_id"], r["groups"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) for r in aligned.collect()}
    plain = [(r[0], *plain_alignment(r[1], *sides)) for r in rows]
    assert found == {(i, groups, a, b, n, sum(links.values())) for i, groups, links, a, b, n in plain}

    texts_with = Counter(pair for _, _, links, *_ in plain for pair in links)
    most = defaultdict(int)
    for (a, _), n in texts_with.items():
        most[a] = max(most[a], n)
    expected = sorted(
        (i is None, i or 0, sum(n for p, n in links.items() if texts_with[p] == most[p[0]]), sum(n * texts_with[p] for p, n in links.items()))
        for i, _, links, *_ in plain
    )
    for broadcast_pairs in (0, 50, 1 << 20):
        counted = count_links(aligned, broadcast_pairs).collect()
        assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_best"], r["count_sum"]) for r in counted) == expected


def test_no_texts(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert count_links(align_tokens(nothing, BPE, PIECES)).collect() == []


def test_fragments_join_in_any_grouping():
    rng = np.random.default_rng(4)
    for _ in range(200):
        length = int(rng.integers(1, 40))
        ends = [np.unique(np.append(rng.integers(1, length + 1, rng.integers(0, 20)), length)) for _ in range(2)]
        a, b = (Tokens(rng.integers(0, 9, len(e)).astype(np.uint32), e) for e in ends)
        cuts = [np.sort(rng.integers(0, len(t.ids) + 1, 4)) for t in (a, b)]
        parts = [
            Fragment.of(tuple(Tokens(t.ids[i:j], t.ends[i:j]) for t, i, j in ((a, *x), (b, *y))))
            for x, y in zip(*(list(zip([0, *c], [*c, len(t.ids)])) for t, c in zip((a, b), cuts)))
        ]
        forward = functools.reduce(Fragment.__add__, parts)
        backward = functools.reduce(lambda later, earlier: earlier + later, parts[::-1])
        whole = Fragment.of((a, b)).whole()
        for joined in (forward, backward, (parts[0] + parts[1]) + (parts[2] + (parts[3] + parts[4]))):
            found = joined.whole()
            assert found.written.tobytes() == whole.written.tobytes()
            assert (found.counts == whole.counts).all() and (found.pairs == whole.pairs).all() and (found.links == whole.links).all()
