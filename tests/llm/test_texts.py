"""Personal data, tokens and packing against direct use of patterns and of the tokenizer library."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from summa.llm.packing import hilbert_keys, pack_documents
from summa.llm.personal_data import BASE_KINDS, find_personal_data, luhn, mask_documents, mask_personal_data, mod_97, scan_documents
from summa.llm.tokens import WordEncoder, byte_batches, count_tokens, load_tokenizer
from tests.llm.rows import SCHEMA, documents, frame

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    """The first four kinds by their whole patterns."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((kind, *m.span()))
    return found


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="aZ9@@..+- ()%0142é\n", max_size=60))
def test_base_spans_equal_those_of_the_whole_patterns(text):
    assert [s[:3] for s in find_personal_data(text) if s.kind in BASE_KINDS] == _plain(text)


# The personal data below is made up for the test.
def test_checksums_and_context_decide_the_doubtful_kinds():
    assert luhn("4111111111111111") and not luhn("4111111111111112") and mod_97("GB82WEST12345698765432")
    kinds = lambda text: [span.kind for span in find_personal_data(text)]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32.") == ["iban"]
    assert kinds("account GB83 WEST 1234 5698 7654 32") == []
    assert kinds("amex card 378282246310005") == ["short_card"] and kinds("lot 378282246310005") == []
    assert kinds("phone 020 7946 0018") == ["local_phone"] and kinds("sum 020 7946 0018") == []
    assert mask_personal_data("to a.b@c.org, +1 (988) 555-2485!") == "to <email>, <phone>!"
    assert mask_personal_data(None) is None and find_personal_data(None) == []


# The account numbers below are made up for the test.
@pytest.mark.parametrize("after", [" BIC COBADEFF", " EUR 50", " 7", " GB82 WEST 1234 5698 7654 32", ""])
@pytest.mark.parametrize("before", ["", "REF AB12 ", "to "])
def test_account_numbers_end_where_their_country_says(before, after):
    masked = mask_personal_data(f"{before}DE89 3704 0044 0532 0130 00{after}")
    assert masked == before + "<iban>" + (" <iban>" if "GB82" in after else after)


def test_long_runs_take_linear_time():
    assert find_personal_data("1" * 300_000 + "a" * 300_000 + "." * 300_000 + "+1" + " " * 300_000) == []


def test_documents_are_scanned_and_masked_in_place(spark):
    docs = frame(spark, [(1, "x a@b.cd", "s", ""), (2, None, None, ""), (1, "x a@b.cd", "s", "")])
    assert sorted(len(r.found) for r in scan_documents(docs).collect()) == [0, 1, 1]
    masked = mask_documents(docs)
    assert masked.columns == docs.columns and {r.text for r in masked.collect()} == {"x <email>", None}


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder(library):
    return WordEncoder(library.to_str())


def _ids(data):
    return np.frombuffer(data, dtype="<u2").tolist()


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=40) | st.text(alphabet="aAéÉİßΣσ'sStT12,.!  \n\t́​\x1c\x85", max_size=40))
def test_words_are_encoded_as_in_the_whole_text(library, encoder, text):
    assert _ids(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_special_strings_and_long_texts_are_encoded_as_the_library_does(library, encoder):
    for text in ("a<|endoftext|>b <|startoftext|> <|EndOfText|>", "word " * 300_000, "x" * 3000, "it's we'll DON'T"):
        assert _ids(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_texts_are_batched_by_bytes_and_split_at_white_space():
    texts = ["é" * 30, None, "ab cd " * 50, "", "x" * 200, "end"]
    batches = list(byte_batches(texts, 100))
    joined = [""] * len(texts)
    for batch in batches:
        assert len(batch) == 1 or sum(len(part.encode()) for _, part in batch) <= 100
        for number, part in batch:
            joined[number] += part
    assert joined == [text or "" for text in texts]


def test_a_tokenizer_that_joins_across_words_is_refused():
    from tokenizers import Tokenizer, models, pre_tokenizers

    other = Tokenizer(models.BPE(vocab={"a": 0, " ": 1, "a ": 2}, merges=[("a", " ")], unk_token="a"))
    other.pre_tokenizer = pre_tokenizers.Split("\n", "isolated")
    with pytest.raises(ValueError):
        WordEncoder(other.to_str())


def test_token_counts(spark, library):
    texts = {i: text or "" for i, text, *_ in documents()}
    for r in count_tokens(frame(spark), load_tokenizer(spark)).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 2048)


def test_hilbert_neighbours_are_one_step_apart():
    side = np.arange(8)
    points = np.array(np.meshgrid(side, side, side)).reshape(3, -1).T
    keys = hilbert_keys(points)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_restore_every_document_and_fill_their_sequences(spark, library):
    rows = documents()[:-2]
    texts = {i: text or "" for i, text, *_ in rows}
    pieces = pack_documents(frame(spark, rows), load_tokenizer(spark)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids + [1]
        assert sum((part for _, part, _ in sorted(by_doc[i])), []) == ids and by_doc[i][0][2] == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0


def test_empty_tables_give_no_rows(spark):
    docs, tokenizer = spark.createDataFrame([], SCHEMA), load_tokenizer(spark)
    for frame_ in (count_tokens(docs, tokenizer), pack_documents(docs, tokenizer), scan_documents(docs), mask_documents(docs)):
        assert frame_.count() == 0
