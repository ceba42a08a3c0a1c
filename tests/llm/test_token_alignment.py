"""Token alignment against a plain alignment of whole texts."""

import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from facetry.llm.token_alignment import Aligner, align_tokens, score_links

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = [" ", " ", "\n", "\t", "a", "Word", "B,", "'s", "é", "1", "　", "\x85", "!", "中文", "<|endoftext|>", "<s>", "retition", "\U0001f600"]


@pytest.fixture(scope="module")
def whole():
    """Groups of a text encoded in one go, as lists of the ids of both sides."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    byte_of = {_spelled(i): i for i in range(256)}

    def align(text):
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            return []
        owner = lambda sizes: [i for i, part in enumerate(sizes) for _ in part]
        ends = [{sum(map(len, side[: i + 1])) for i in range(len(side))} for side in (bytes_a, bytes_b)]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append(tuple([ids[i] for i in dict.fromkeys(owner(side)[start:end])] for ids, side in ((ids_a, bytes_a), (ids_b, bytes_b))))
            start = end
        return groups

    return align


def _spelled(byte):
    """The character that stands for a byte in the vocabulary."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return chr(byte) if byte in visible else chr(0x100 + sum(1 for b in range(byte) if b not in visible))


def _text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def _texts():
    pick = random.Random(3)
    made = ["".join(pick.choices(PARTS, k=pick.randint(0, 40))) for _ in range(300)]
    return made + [None, "", " ", "  ", "a ", "a  ", "▁ a", "x" * 500, "no\nspaces\nhere" * 30]


@pytest.mark.parametrize("chunk", [7, 1 << 16])
def test_alignment_equals_whole_texts(spark, whole, chunk):
    texts = _texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, groups string")
    got = {r.id: r for r in score_links(align_tokens(df, "id", "text", *PATHS, chunk=chunk), frequent=50).collect()}
    groups = {i: whole(t or "") for i, t in enumerate(texts)}
    links = {i: [(a, b) for left, right in own for a in left for b in right] for i, own in groups.items()}
    count, best = Counter(pair for own in links.values() for pair in set(own)), defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for i, own in groups.items():
        r = got[i]
        assert r.groups == _text(own), texts[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links[i]))
        assert (r.count_sum, r.n_best) == (sum(count[p] for p in links[i]), sum(count[p] == best[p[0]] for p in links[i]))
    assert len(got) == len(texts) and sum(map(bool, groups.values())) > 250


def test_fragments_join_in_any_bracketing(whole):
    aligner, pick = Aligner(*PATHS), random.Random(4)
    for text in filter(None, _texts()):
        cuts = sorted(pick.choices(range(len(text) + 1), k=4))
        parts = [aligner.fragment(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)])]
        while len(parts) > 1:
            at = pick.randrange(len(parts) - 1)
            parts[at : at + 2] = [aligner.join(parts[at], parts[at + 1])]
        assert aligner.close(parts[0]) == _text(whole(text)), text
    assert aligner.fragment("ord next wor").tail == "wor"


def test_no_texts(spark):
    df = spark.createDataFrame([], "id long, text string")
    assert score_links(align_tokens(df, "id", "text", *PATHS)).count() == 0
