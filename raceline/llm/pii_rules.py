"""PII detection rules: regexes that generate candidate spans, and the word lists used by the labeling functions.

Patterns use possessive quantifiers and match only from the start of a character run. They match the same text as
their backtracking equivalents, but in linear time and without recursion, regardless of text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from raceline.llm.frames import bind_once


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})".replace("~", " ")


# Common given names in several languages.
GIVEN_NAMES = _any_of(
    "ahmed alice ana andrea andreas anna anne antonio barbara bob carlos carmen charles chen christopher claire daniel "
    "david elena elizabeth emily emma fatima francisco george hans helen isabel ivan james jane javier jean jennifer "
    "jessica john jorge jose josé joseph juan julia karen klaus laura linda lisa luis manuel margaret maria maría "
    "marie mark mary matthew michael michel mohammed monika nancy nicolas olivia patricia paul pedro peter philippe "
    "pierre priya richard robert sabine sarah sofia sophie stefan steven susan thomas ursula wei william wolfgang yuki"
)
# Words indicating that a capitalised word pair names a place, organisation or title rather than a person.
NON_PERSONAL_WORDS = _any_of(
    "the new north south east west united saint san university college institute company corporation foundation "
    "street road avenue city river lake park license public general version"
)
ROLE_MAILBOXES = _any_of(
    "admin contact help info noreply no-reply postmaster sales support webmaster"
)
EMAIL_TLDS = _any_of("com org net edu gov io de fr es uk it nl")
STREET_SUFFIXES = _any_of(
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Place Square Way"
)
MONTHS = _any_of(
    "January February March April May June July August September October November December"
)
# API key prefixes of well-known services.
API_KEY_PREFIXES = _any_of("akia asia aiza ghp_ gho_ glpat- sk- sk_live_ xox[abp]-")
# Context words that precede a non-personal number or code, and units that follow a measurement.
NON_PERSONAL_CUES = _any_of(
    "version release build order invoice isbn serial sku part commit checksum sha1? sha256 md5"
)
UNITS = _any_of("kg km mm cm ms mb gb px bytes units")

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class PiiDetector:
    """A rule that emits the leftmost, non-overlapping matches of `pattern` as candidate spans of type `kind`.

    `trigger` is a prefilter: only texts that match it are searched. `well_formed` is an optional strict validator.
    If `base` is set, a match is reported if and only if it passes validation; otherwise the classifier decides. The
    remaining patterns are applied to lowercased text: `known` and `impersonal` to the match, `cue` to the preceding
    context.
    """

    kind: str
    pattern: str
    trigger: str = "[0-9]"
    well_formed: Callable[[Column], Column] | None = None
    base: bool = False
    known: str | None = None
    impersonal: str | None = None
    cue: str | None = None


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_card_number(match: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(
        F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0), apply_luhn_weight
    )
    passes_luhn = (
        F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )
    return F.length(_extract_digits(match)).between(13, 19) & passes_luhn


def _is_valid_iban(match: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rearranged = bind_once(
        match, lambda iban: F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    )
    return (
        F.aggregate(
            F.regexp_extract_all(rearranged, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_mod97,
        )
        == 1
    )


def _after(keywords: str) -> str:
    """Build a regex matching text that ends with one of the keywords, followed by at most two other words."""
    return rf"(?<![a-z]){_any_of(keywords)}(?:\W+\w+){{0,2}}\W*$"


DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        well_formed=lambda match: F.lit(True),
        base=True,
        known=rf"\.{EMAIL_TLDS}$",
        impersonal=f"^{ROLE_MAILBOXES}@",
        cue=_after("e-?mail mail contact write reach from"),
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        well_formed=lambda match: match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        base=True,
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
        cue=_after("ip address host client login"),
    ),
    PiiDetector(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        well_formed=_is_valid_card_number,
        base=True,
        known="^(?:4|5[1-5]|3[47]|6011).{12}",
        cue=_after("card visa mastercard amex credit debit payment"),
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=lambda match: F.length(_extract_digits(match)).between(9, 15),
        base=True,
        known=r"^\+(?:1|33|34|39|44|49|81|86|91)[ (.-]",
        cue=_after("phone telephone tel call mobile cell fax"),
    ),
    PiiDetector(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![\w-]|\.[0-9])",
        well_formed=lambda match: match.rlike(r"^\(?[2-9]"),
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
        cue=_after("phone telephone tel call mobile cell fax"),
    ),
    PiiDetector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        well_formed=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        cue=_after("ssn social~security taxpayer"),
    ),
    PiiDetector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        well_formed=_is_valid_iban,
        cue=_after("iban account bank transfer"),
    ),
    PiiDetector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        known=f"^{API_KEY_PREFIXES}",
        cue=_after("token key secret password passwd bearer credentials?"),
    ),
    PiiDetector(
        "birth_date",
        rf"\b(?:[0-9]{{4}}-[01][0-9]-[0-3][0-9]|(?:[0-3]?[0-9][./][0-3]?[0-9][./]"
        rf"|[0-3]?[0-9] {MONTHS} |{MONTHS} [0-3]?[0-9], )[0-9]{{4}})\b",
        cue=_after("born birth birthday dob"),
    ),
    PiiDetector(
        "address",
        rf"\b[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {STREET_SUFFIXES}\b",
        known=f" {STREET_SUFFIXES.lower()}$",
        cue=_after("address lives? living resides? ship deliver"),
    ),
    PiiDetector(
        "name",
        r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?![\p{L}\p{N}]| \p{Lu}\p{Ll})",
        trigger=" ",
        known=f"^{GIVEN_NAMES} ",
        impersonal=rf"\b{NON_PERSONAL_WORDS}\b|^(\S+) \1$",
        cue=rf"\b{_any_of('mr mrs ms dr prof herr frau mme sra name~is name: dear signed patient')}\W{{1,3}}$",
    ),
)
