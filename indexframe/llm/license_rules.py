"""Signature rules for licence detection."""

from dataclasses import dataclass
from pathlib import Path

# Rule priorities and the confidence score of a match at each priority.
MENTION, NAME, VERSION, WORDING = 1, 2, 3, 4
CONFIDENCE = {MENTION: 0.4, NAME: 0.7, VERSION: 0.9, WORDING: 1.0}

_PRIORITIES = {"mention": MENTION, "name": NAME, "version": VERSION, "wording": WORDING}
_SHORTHANDS = {"<L>": "licen[cs]e", "<V>": "(?:version |ver |v ?)?"}


@dataclass(frozen=True)
class LicenseRule:
    """A regular expression matched against lower-case words separated by single spaces.

    Any text that matches ``pattern`` must contain one of the ``keywords`` as a whole word.
    """

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def load_standard_rules() -> list[LicenseRule]:
    """Load the rules bundled with the library."""
    return parse_rules(Path(__file__).with_suffix(".txt").read_text(encoding="utf-8"))


def parse_rules(text: str) -> list[LicenseRule]:
    """Parse rules in the format documented in the header of ``license_rules.txt``."""
    rules = []
    for line in text.splitlines():
        if line.strip() and not line.startswith("#"):
            label, priority, keywords, pattern = line.strip().split(maxsplit=3)
            for shorthand, expansion in _SHORTHANDS.items():
                pattern = pattern.replace(shorthand, expansion)
            rules.append(
                LicenseRule(
                    label, _PRIORITIES[priority], tuple(keywords.split(",")), pattern
                )
            )
    return rules
