"""Token ids and token counts of whole texts, as a public tokenizer's library gives them."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summa.llm.memory import give_back

#: Long texts are encoded word by word in segments of about this many characters, and new words in batches of as many.
SEGMENT = 1 << 20

#: Whole texts are encoded in batches of about this many bytes.
BATCH_BYTES = 1 << 18

#: A worker remembers the ids of at most this many words, then starts anew.
KNOWN_WORDS = 1 << 19

#: A word of Latin letters with closing signs other than apostrophes; the tokenizer always splits between the two and
#: ignores case.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch

#: Made-up text whose ids show whether a tokenizer can be used word by word.
_PROBE = "The Déjà-vu of  'Straße' isn't 1,234\n\nÉcole: naïve?! don't ... Ünïcode,x\tñandú"


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's JSON file as a broadcast value of fixed size, so executors need no copy of the file.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def segments(text: str, size: int = SEGMENT) -> Iterator[str]:
    """Parts of a text of about ``size`` characters, each but the last ending with a space or line feed.

    The tokenizer drops white space and never joins what it separates, so the
    ids of a text are those of its parts in order.
    """
    at = 0
    while len(text) - at > size:
        ends = [end for end in (text.find(" ", at + size), text.find("\n", at + size)) if end >= 0]
        if not ends:
            break
        yield text[at : min(ends) + 1]
        at = min(ends) + 1
    yield text[at:]


class WordEncoder:
    """Encodes texts word by word with the tokenizer library, which sees each distinct word once.

    Only for tokenizers of UTF-8 bytes that drop white space, ignore case and
    split letters from punctuation; others are refused.  Words of letters go
    straight to the library's model, all others through its whole encoding.
    Ids are kept as bytes of little-endian 16-bit numbers.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(definition)
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary has more than 65,536 ids")
        self._known: dict[str, bytes] = {}
        self._model = self._tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {code: spell(chr(code))[0][0] for code in range(0xDF, 0x100)}
        whole = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        if np.frombuffer(self.encode(_PROBE), dtype="<u2").tolist() != whole:
            raise ValueError("this tokenizer can't be used word by word")

    def _learn_letters(self, words: set[str]) -> None:
        """Look up words of small letters, spelled as the model spells their bytes."""
        for word in words:
            tokens = self._model.tokenize(word.translate(self._spelling))
            self._known[word] = b"".join([token.id.to_bytes(2, "little") for token in tokens])

    def _learn(self, words: list[str]) -> None:
        """Encode new words joined by line feeds, in batches of about equal length."""
        batch: list[str] = []
        size = 0
        for word in words:
            batch.append(word)
            size += len(word) + 1
            if size > SEGMENT:
                self._learn_batch(batch)
                batch, size = [], 0
        if batch:
            self._learn_batch(batch)

    def _learn_batch(self, words: list[str]) -> None:
        encoded = self._tokenizer.encode("\n".join(words), add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u2").tobytes()
        at = np.fromiter((start for start, _ in encoded.offsets), dtype=np.int64, count=len(encoded.ids))
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        bounds = (2 * np.searchsorted(at, starts)).tolist()
        for i, word in enumerate(words):
            self._known[word] = ids[bounds[i] : bounds[i + 1]]

    def _encode_segment(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self._known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = {word for word in words if word not in known}
        plain = {word: parts.groups() for word in new if (parts := _PLAIN(word))}
        small = {letters.lower() for letters, _ in plain.values()}
        self._learn_letters({word for word in small if word not in known})
        others = {signs for _, signs in plain.values()} | (new - plain.keys())
        self._learn([word for word in others if word not in known])
        for word, (letters, signs) in plain.items():
            known[word] = known[letters.lower()] + known[signs]
        return b"".join(map(known.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text, without added special tokens; none for a null text."""
        return b"".join(map(self._encode_segment, segments(text or "")))


@lru_cache(maxsize=1)
def _kept_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task; memory of earlier batches is given back first."""
    give_back()
    return _kept_encoder(definition)


@lru_cache(maxsize=1)
def _kept_tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Tokenizer.from_str(definition)


def byte_batches(texts: Iterable[str | None], size: int = BATCH_BYTES) -> Iterator[list[tuple[int, str]]]:
    """Parts of texts with their text's number, in batches of about ``size`` bytes; long texts are split at white space."""
    batch: list[tuple[int, str]] = []
    filled = 0
    for number, text in enumerate(texts):
        for part in segments(text or "", size):
            n_bytes = len(part.encode())
            if batch and filled + n_bytes > size:
                yield batch
                batch, filled = [], 0
            batch.append((number, part))
            filled += n_bytes
    if batch:
        yield batch


def count_tokens(docs: DataFrame, tokenizer: Broadcast, limit: int = 2048) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    Whole texts go to the tokenizer library in batches balanced by bytes and
    only their lengths come back.  The tokenizer has to drop white space,
    where long texts are split.  Null and empty texts have no tokens;
    repeated rows are counted alike; an empty table gives an empty result;
    other columns aren't read.
    """

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        give_back()
        encode = _kept_tokenizer(tokenizer.value).encode_batch_fast
        counts = np.zeros(len(texts), dtype=np.int64)
        for batch in byte_batches(text.as_py() for text in texts):
            for (number, _), encoded in zip(batch, encode([part for _, part in batch], add_special_tokens=False)):
                counts[number] += len(encoded)
        return pa.array(counts)

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), lengths("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
