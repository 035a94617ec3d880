"""Splits text into the words that a byte-pair tokenizer merges, as the tokenizers library does.

White space always ends a word, so whatever a worker finds out about the text between two spaces
holds wherever that text occurs. ``WordMemo`` keeps such findings.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

from vitrine.llm.transducer import byte_symbols

# Distinct pieces of text whose result a worker keeps.
MAX_WORDS = 200_000


class WordSplitter:
    """Words of a text in byte symbols, by the definition in a tokenizer's JSON file."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.special = [t["content"].encode() for t in config["added_tokens"]]
        self.shortest = min(map(len, self.special), default=0)
        self.pattern = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = dict(enumerate(byte_symbols()))

    def holds_special(self, text: bytes) -> bool:
        return len(text) >= self.shortest and any(t in text for t in self.special)

    def normalized(self, text: str) -> str:
        # Python lowers case as the library does, but for a sigma that ends a word.
        if unicodedata.is_normalized("NFC", text) and "\u03a3" not in text:
            return text.lower()
        return self.library.normalizer.normalize_str(text)

    def words(self, text: bytes) -> list[str]:
        """Words of a text without white space; letters alone are one word."""
        plain = text.lower().decode() if text.isascii() else self.normalized(text.decode())
        found = [plain] if plain.isalpha() else self.pattern.findall(plain)
        if plain.isascii() and plain.isprintable():
            return found
        return [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.symbols)
                for w in found]


class WordMemo(dict):
    """``{text between spaces: result}``, filled by ``find`` and bounded in size."""

    def __init__(self, find: Callable):
        super().__init__()
        self.find = find

    def __missing__(self, text):
        if len(self) >= MAX_WORDS:
            self.clear()
        self[text] = out = self.find(text)
        return out

    def learn(self, texts: list, results: list) -> None:
        """Keeps results that were found together."""
        if len(self) + len(texts) > MAX_WORDS:
            self.clear()
        self.update(zip(texts, results, strict=True))
