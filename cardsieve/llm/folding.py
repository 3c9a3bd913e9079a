"""Text normalization for obfuscated words: homoglyphs, invisible characters and leetspeak substitutions."""

import unicodedata

from cardsieve.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# Maps each Latin letter to the case-folded Cyrillic, Greek and small-capital letters that resemble it in either case.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вβʙ",
    "c": "сᴄ",
    "d": "ԁᴅ",
    "e": "еεᴇ",
    "g": "ɡɢ",
    "h": "нһʜ",
    "i": "іιıɪ",
    "j": "јᴊ",
    "k": "кκᴋ",
    "l": "ӏʟ",
    "m": "мμᴍ",
    "n": "ηɴ",
    "o": "оοᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγʏ",
    "z": "ζᴢ",
}
# Leetspeak substitutions from digits and symbols to letters. "1" can also mean "l".
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}
SUBSTITUTION_SYMBOLS = "@$"


class TextNormalizer:
    """Normalizes text to lowercase words separated by single spaces, with a leading and trailing space."""

    def __init__(self) -> None:
        self._characters = _CharacterMap(
            {
                ord(glyph): latin
                for latin, glyphs in HOMOGLYPHS.items()
                for glyph in glyphs
            }
        )
        self._tables = {
            (map_symbols, one_as): _build_byte_table(
                SUBSTITUTIONS
                | {"1": one_as}
                | ({} if map_symbols else dict.fromkeys(SUBSTITUTION_SYMBOLS, " "))
            )
            for map_symbols in (False, True)
            for one_as in "il"
        }

    def letters(self, text: str) -> str:
        """Normalize case, width and homoglyphs and strip punctuation, keeping digits and substitution symbols."""
        words = (
            unicodedata.normalize("NFKC", text)
            .casefold()
            .translate(self._characters)
            .split()
        )
        return f" {' '.join(words)} "

    def readings(self, normalized: str) -> list[str]:
        """Return the leetspeak decodings of a string produced by ``letters``, each the same length as the input.

        The first variant treats symbols as punctuation and "1" as "i". Others are included only if they differ.
        """
        symbol_modes = (
            (False, True)
            if any(symbol in normalized for symbol in SUBSTITUTION_SYMBOLS)
            else (False,)
        )
        one_variants = "il" if "1" in normalized else "i"
        raw = normalized.encode()
        return [
            raw.translate(self._tables[mode, one_as]).decode()
            for mode in symbol_modes
            for one_as in one_variants
        ]

    def fold(self, text: str) -> str:
        """Normalize the text and return its first leetspeak decoding."""
        return self.readings(self.letters(text))[0]


class _CharacterMap(dict):
    """A ``str.translate`` table that classifies each character on first lookup and caches the result."""

    def __missing__(self, code_point: int) -> str | None:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf" or unicodedata.name(character, "").startswith(
            ("COMBINING", "VARIATION SELECTOR")
        ):
            self[code_point] = None
        else:
            self[code_point] = (
                character
                if category[0] in "LMN" or character in SUBSTITUTION_SYMBOLS
                else " "
            )
        return self[code_point]


def _build_byte_table(replacements: dict[str, str]) -> bytes:
    return bytes.maketrans(
        "".join(replacements).encode(), "".join(replacements.values()).encode()
    )
