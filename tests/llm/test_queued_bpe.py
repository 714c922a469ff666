"""Ids and texts equal those of the library that defines the vocabulary's format."""

import hashlib

from tokenizers import Tokenizer

from macroframe.llm import queued_bpe
from tests.llm.test_tokens import ODD_TEXTS, mixtures

WHITE_SPACE_AND_CONTROLS = ["".join(f"a{chr(c)}{chr(c)}b {chr(c)}1" for c in (*range(0x20), 0x85, 0xA0, 0x180E, 0x2003, 0x200B, 0x3000, 0xFEFF))]


def test_ids_and_decoded_texts(documents, vocabulary):
    definition = vocabulary("byte_bpe_50k.json").decode()
    library, texts = Tokenizer.from_str(definition), ODD_TEXTS + mixtures(200) + WHITE_SPACE_AND_CONTROLS
    docs = documents(texts).withColumnRenamed("lang", "token_ids")  # a clashing name is replaced
    tokens = queued_bpe.encode(docs, definition)
    assert tokens.columns == ["doc_id", "text", "n_chars", "token_ids"]
    decoded = queued_bpe.decode(tokens, definition).collect()
    digests = {row.doc_id: row for row in queued_bpe.round_trip_digests(docs, definition).collect()}
    assert len(decoded) == len(digests) == len(texts)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in decoded:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.decoded) == (ids, row.text or "")
        found = digests[row.doc_id]
        assert (found.n_tokens, found.ids_sha256, found.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(row.text or ""))
    assert queued_bpe.round_trip_digests(documents([]), definition).count() == 0


def test_tokens_that_cut_characters_decode_like_the_library(vocabulary):
    definition = vocabulary("byte_bpe_50k.json").decode()
    own, library = queued_bpe.Vocabulary(definition), Tokenizer.from_str(definition)
    for start in range(0, 50_000, 7):
        ids = [start, 255 - start % 200, 50256, start // 2]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)
