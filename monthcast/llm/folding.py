"""Text normalisation for obfuscated spellings that are used to evade word filters."""

import re
import unicodedata

# Lowercase Cyrillic, Greek and phonetic letters that resemble a Latin letter in upper or lower case.
_HOMOGLYPHS_BY_LETTER = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһη",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "пν",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
_HOMOGLYPH_TABLE = {
    ord(homoglyph): latin
    for latin, homoglyphs in _HOMOGLYPHS_BY_LETTER.items()
    for homoglyph in homoglyphs
}
# Placeholder for a "1" inside a word, which may stand for either "i" or "l".
AMBIGUOUS_I_OR_L = "|"
# Digits and symbols that replace letters in leetspeak.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": AMBIGUOUS_I_OR_L,
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}
_LEET_TABLE = str.maketrans(_LEET_SUBSTITUTIONS)
_LEET_RUN_PATTERN = re.compile("[0-9@$][0-9@$]*")
_COMBINING_MARKS = range(0x300, 0x370)


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's replacement on first lookup."""

    def __missing__(self, code: int) -> str | None:
        category = unicodedata.category(chr(code))
        if category == "Cf" or code in _COMBINING_MARKS:
            self[code] = None
        else:
            self[code] = (
                chr(code)
                if category[0] in "LMN" or chr(code) in _LEET_SUBSTITUTIONS
                else " "
            )
        return self[code]


_TRANSLATION_TABLE = _LazyTranslationTable(_HOMOGLYPH_TABLE)


def fold(text: str | None) -> str:
    """Return the normalised words of ``text``, separated by single spaces.

    Normalises case, width and font variants and homoglyphs, and strips invisible characters and stacked combining
    marks. Leetspeak digits and symbols inside words become letters or ``AMBIGUOUS_I_OR_L``, while standalone numbers
    are unchanged. Accented letters are preserved because they distinguish words.
    """
    normalized = (
        unicodedata.normalize("NFKC", text or "").lower().translate(_TRANSLATION_TABLE)
    )
    return " ".join(_LEET_RUN_PATTERN.sub(_decode_leetspeak, f" {normalized} ").split())


def _decode_leetspeak(run: re.Match) -> str:
    follows_letter = run.string[run.start() - 1] != " "
    precedes_letter = run.string[run.end()] != " "
    is_mention = run[0] == "@" and not follows_letter
    if is_mention:
        return " "
    return (
        run[0].translate(_LEET_TABLE) if follows_letter or precedes_letter else run[0]
    )
