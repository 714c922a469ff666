"""Token counts and ids equal those of the libraries on whole texts, however they are cut."""

import random

from tokenizers import Tokenizer

from macroframe.llm import bpe, token_counts

PARTS = ["a", "b", " ", "  ", "\n", "'", "s", "re", "<|endoftext|>", "é", "日本", "1", "!", "ll", "word", " the", "😀"]
ODD_TEXTS = [None, "", " ", "a  b", "a\n b", "tail ", "\0 zero", "x" * 3000, "<|endoftext|> <|endoftext|>", "same", "same"]


def mixtures(n):
    r = random.Random(3)
    return ["".join(r.choice(PARTS) for _ in range(r.randint(0, 200))) for _ in range(n)]


def test_overlapping_chunks_count_like_the_whole(vocabulary):
    definition = vocabulary("byte_bpe_50k.json").decode()
    tokenizer, whole = token_counts.load_tokenizer(definition), Tokenizer.from_str(definition)
    r = random.Random(4)
    for text in mixtures(500):
        assert token_counts.count_long(tokenizer, text, r.randint(5, 60), r.randint(1, 30)) == len(whole.encode(text).ids)


def test_pieces_encode_like_the_whole(vocabulary):
    encoding, r = bpe.load_encoding(vocabulary("byte_bpe_50k.tiktoken")), random.Random(5)
    for text in mixtures(500):
        parts = bpe.pieces(text, r.randint(5, 60), r.randint(1, 30))
        assert "".join(parts) == text
        assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_counts_of_odd_texts(documents, vocabulary):
    definition = vocabulary("byte_bpe_50k.json").decode()
    whole, texts = Tokenizer.from_str(definition), ODD_TEXTS + mixtures(50)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(texts), definition, chunk=100, overlap=10).collect()}
    assert got == {k: (len((t or "").encode()), len(whole.encode(t or "").ids)) for k, t in enumerate(texts)}
    assert token_counts.count_tokens(documents([]), definition).count() == 0


def test_round_trip_keeps_other_columns(documents, vocabulary):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    docs = documents(ODD_TEXTS).withColumnRenamed("lang", "token_ids")  # a clashing name is replaced
    tokens = bpe.encode(docs, ranks)
    assert tokens.columns == ["doc_id", "text", "n_chars", "token_ids"]
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in bpe.decode(tokens, ranks).collect())
