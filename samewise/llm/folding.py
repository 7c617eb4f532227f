"""Normalisation of obfuscated spellings that evade lexicon matching: accents, homoglyphs and leetspeak."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
import regex

from samewise.llm.arrays import as_lists
from samewise.llm.words import Words

# Maps each Latin letter to its Cyrillic, Greek, small-capital and stroked homoglyphs.
HOMOGLYPHS = {
    "a": "АаΑαɑᴀ",
    "b": "ВвЬьΒβʙ",
    "c": "Ссςᴄ",
    "d": "ԁđĐᴅ",
    "e": "ЕеЄєΕεᴇ",
    "f": "ꜰ",
    "g": "ɡɢ",
    "h": "НнҺһΗʜ",
    "i": "ІіΙιıɪ",
    "j": "Јјᴊ",
    "k": "КкΚκᴋ",
    "l": "Ӏӏłʟ",
    "m": "МмΜᴍ",
    "n": "пΝηɴ",
    "o": "ОоΟοσØøᴏ",
    "p": "РрΡρᴘ",
    "q": "Ԛԛ",
    "r": "гʀ",
    "s": "Ѕѕꜱ",
    "t": "ТтΤτᴛ",
    "u": "υμᴜ",
    "v": "Ѵѵνᴠ",
    "w": "Ԝԝωᴡ",
    "x": "ХхΧχ",
    "y": "УуΥγʏ",
    "z": "Ζᴢ",
}

# Digits and symbols used in place of letters. Those that can mean either i or l map to ``AMBIGUOUS_IL``.
AMBIGUOUS_IL = "1"
LEET_SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": AMBIGUOUS_IL,
    "|": AMBIGUOUS_IL,
}

_HOMOGLYPH_TABLE = str.maketrans(
    {
        homoglyph: letter
        for letter, homoglyphs in HOMOGLYPHS.items()
        for homoglyph in homoglyphs
    }
)
_LEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_INVISIBLE_PATTERN = regex.compile(r"[\p{Mn}\p{Me}\p{Cf}]+")

# Matches letters and digits, allowing up to two consecutive symbols inside and up to two of @ and $ at either end.
_TOKEN_PATTERN = regex.compile(
    r"(?:(?<![@$])[@$]{1,2})?[\p{L}\p{M}\p{N}]++(?:[@$!|]{1,2}[\p{L}\p{M}\p{N}]++)*+(?:[@$]{1,2}(?![@$]))?"
)


def fold(text: str) -> str:
    """Normalise ``text`` to plain lowercase words, each prefixed with a single space.

    Punctuation separates words. Numbers are unchanged; digits become letters only in tokens that are not numbers.
    """
    if not text.isascii():
        text = _INVISIBLE_PATTERN.sub("", unicodedata.normalize("NFKD", text))
    if not text.isascii():
        text = text.translate(_HOMOGLYPH_TABLE).casefold().translate(_HOMOGLYPH_TABLE)
    if (word := text.rstrip(".,")).isalpha():
        return f" {word.lower()}"
    tokens = _TOKEN_PATTERN.findall(text.lower())
    return "".join(
        f" {token if token.strip('@$').isdigit() else token.translate(_LEET_TABLE)}"
        for token in tokens
    )


def fold_batch(texts: pa.Array) -> pa.Array:
    """Apply ``fold`` to a batch of texts, normalising each distinct word only once."""
    words = Words.of(texts)
    folded = pa.array(
        map(fold, words.vocabulary.to_numpy(zero_copy_only=False)), pa.string()
    )
    return pc.binary_join(as_lists(folded.take(words.codes), words.offsets), "")
