"""Public tokenizers applied word by word, so that a task encodes each word only once.

Most vocabularies never join text across a single space between words. There texts are cut, and the
tokens of a word are kept for the next text that holds it; joined, they are exactly those of the whole
text. Vocabularies of which this isn't known get whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from hashlib import sha256
from importlib.metadata import version

#: Words remembered by a task, and the longest one worth it in characters.
REMEMBERED, LONGEST = 500_000, 64
#: Spaces at which a text can't simply be split, and the places where it still can be cut.
UNEVEN, BETWEEN = re.compile(r"\A | (?:\s|\Z)"), re.compile(r"(?<=\S)(?= \S)")
#: Letters that every release of Unicode knows, then ASCII punctuation other than the apostrophe of contractions.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@[-`{-~]*)")


class Vocabulary:
    """The content of a tokenizer file. Tasks get this, not the path, and build the library's tokenizer from it."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.library = "sentencepiece" if path.endswith(".model") else "tokenizers"

    @property
    def digest(self) -> str:
        """Names what a text's tokens depend on besides the text: the content and the library's release."""
        return sha256(self.content + f"{self.library} {version(self.library)}".encode()).hexdigest()


def load(content: bytes, library: str):
    """The library's own tokenizer, which neither cuts nor fills up texts and runs in one thread."""
    if library == "sentencepiece":
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=content)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class Encoder:
    """Token ids by a vocabulary, without begin and end tokens.

    ``plain`` reads the strings of special tokens in a text as ordinary text; otherwise the library's default holds.
    """

    def __init__(self, content: bytes, library: str, plain: bool = False):
        self.tokenizer = load(content, library)
        self.pieces = library == "sentencepiece"
        if self.pieces:
            names = (self.tokenizer.id_to_piece(i) for i in range(self.tokenizer.vocab_size()))
            self.by_word = not any("▁" in name.lstrip("▁") for name in names)
            return
        self.tokenizer.encode_special_tokens = plain
        kind = json.loads(content)
        before = kind["pre_tokenizer"] or {}
        special = [token["content"] for token in kind["added_tokens"] if " " in token["content"] or PLAIN.match(token["content"])]
        loose = any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in kind["added_tokens"])
        self.by_word = (before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
                        and not kind["normalizer"] and kind["model"]["type"] == "BPE" and not special and not loose)
        self.letters = byte_letters()

    def token_bytes(self) -> list[bytes]:
        """The UTF-8 bytes that each id stands for in a text."""
        if self.pieces:
            names = map(self.tokenizer.id_to_piece, range(self.tokenizer.vocab_size()))
            return [bytes([int(name[3:5], 16)]) if self.tokenizer.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        written = {letter: byte for byte, letter in self.letters.items()}
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        return [bytes(map(written.__getitem__, name)) if written.keys() >= set(name) else name.encode() for name in names]

    def cut(self, text: str) -> list[str]:
        """The words of a text, without the one space before each but the first."""
        if not self.by_word:
            return [text]
        if not UNEVEN.search(text):
            return text.split(" ")
        first, *others = BETWEEN.split(text)
        return [first, *(word[1:] for word in others)]

    def first(self, texts: list[str]) -> Iterable[list[int]]:
        """The tokens of texts, or of words that begin one."""
        if self.pieces:
            return self.tokenizer.encode(texts, num_threads=1)
        return (found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def later(self, words: list[str]) -> Iterable[list[int]]:
        """The tokens of words and of the space before each."""
        if self.pieces:
            return self.first(words)
        tokens = [self._plain_word(word) for word in words]
        others = iter(self.first([" " + word for word, known in zip(words, tokens) if known is None]))
        return (next(others) if known is None else known for known in tokens)

    def _plain_word(self, word: str) -> list[int] | None:
        """The tokens of a word of common letters, straight from the merges; None for other words."""
        match = PLAIN.fullmatch(word)
        if not match:
            return None
        letters, signs = match.groups()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.letters)
        merge = self.tokenizer.model.tokenize
        return [token.id for part in (self.letters[0x20] + letters, signs) if part for token in merge(part)]


class Learned(dict):
    """What a function says of words, asked once for all new ones of a call.

    Long words are forgotten at the next call, and all words once there are too many.
    """

    def __init__(self, ask: Callable[[list[str]], Iterable]):
        self.ask, self.passing = ask, []

    def of(self, words: Iterable[str]) -> Learned:
        for word in self.passing:
            self.pop(word, None)
        if len(self) > REMEMBERED:
            self.clear()
        new = list(set(words) - self.keys())
        for k in range(0, len(new), 5000):
            self.update(zip(new[k : k + 5000], self.ask(new[k : k + 5000])))
        self.passing = [word for word in new if len(word) > LONGEST]
        return self
