"""Personal data (PII) types: candidate patterns and the labeling functions that vote on matches.

Patterns use possessive quantifiers and match only from the start of a run of their characters, so
matching takes linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    conv,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    substring,
    when,
)

from nightledger.llm.expressions import let

# Gazetteers, written as regex alternations.
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Anna|Antonio|Carlos|Carmen|Claire|Daniel|David|Elena|Elizabeth|Emma|Fatima|"
    "François|Hans|Ivan|James|Jane|Jean|Jennifer|John|José|Juan|Julia|Jürgen|Klaus|Laura|Linda|"
    "Luis|Maria|María|Marie|Mary|Michael|Mohammed|Olga|Paul|Peter|Pierre|Priya|Robert|Sarah|"
    "Sophie|Susan|Thomas|Ursula|Wei|William"
)
FAMILY_NAMES = (
    "Bernard|Brown|Chen|Davis|Dubois|Fernández|Fischer|García|González|Ivanov|Johnson|Jones|Khan|"
    "Kim|López|Martin|Martínez|Meyer|Miller|Moreau|Müller|Nguyen|Patel|Petit|Rodríguez|Schmidt|"
    "Schneider|Singh|Smith|Taylor|Wang|Weber|Williams|Wilson"
)
PLACE_WORDS = (
    "Airport|Bank|Bay|City|College|County|Hall|Hospital|Inc|Ltd|Park|River|University"
)
STREET_WORDS = "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Rd|Road|St|Street|Way"
TITLES = "Dr|Frau|Herr|Madame|Miss|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra"
SENTENCE_OPENERS = "Ask|By|Call|Contact|Dear|From|Hello|Hi|Thanks|The|To|With"
MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|outlook|proton|yahoo|yandex"
CARD_PREFIXES = "2[2-7]|3[47]|4|5[1-5]|6011|65"
CALLING_CODES = "1|7|31|33|34|39|41|43|44|48|49|52|55|61|81|86|91"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"

# Votes on a candidate's text: true, false, or null to abstain.
LabelingFunction = Callable[[Column], Column]


def _regex_labeler(yes: str | None = None, no: str | None = None) -> LabelingFunction:
    """Build a labeler that returns false if ``no`` matches, else true if ``yes`` does, else null."""

    def label(text: Column) -> Column:
        cases = ((no, False), (yes, True))
        branches = (
            when(text.rlike(pattern), vote) for pattern, vote in cases if pattern
        )
        return coalesce(*branches, lit(None).cast("boolean"))

    return label


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _is_ipv4_address(ip: Column) -> Column:
    octet_pattern = r"^0*+(?:1?\d?\d?|2[0-4]\d|25[0-5])$"
    return forall(split(ip, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(card: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def luhn_term(position: Column) -> Column:
            digit = substring(digits, -position, 1).cast("int")
            return when(position % 2 == 1, digit).otherwise(
                2 * digit - (digit > 4).cast("int") * 9
            )

        positions = sequence(lit(1), length(digits))
        checksum = aggregate(
            positions, lit(0), lambda acc, position: acc + luhn_term(position)
        )
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(card), passes_luhn)


def _is_iban(iban: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(iban, "^(.{4})(.*)$", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\S"), 0), lit(0), update_mod97) == 1
    )


class PersonalDataKind(NamedTuple):
    """Detection rules for one type of personal data.

    ``valid`` checks checksums and ranges, ``layout`` checks conventional formatting, and ``listed``
    checks the gazetteers. ``cues`` are context keywords that precede a match. If ``stands_alone`` is
    set, valid matches are reported regardless of the other labelers. ``hint`` is a prefilter
    pattern: texts that do not match it can be skipped.
    """

    pattern: str
    cues: str
    valid: LabelingFunction = _regex_labeler()
    layout: LabelingFunction = _regex_labeler()
    listed: LabelingFunction = _regex_labeler()
    stands_alone: bool = False
    hint: str | None = "[0-9]"


_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"

KINDS = {
    "email": PersonalDataKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contact|correo|courriel|e-?mail|write",
        valid=lambda email: lit(True),
        listed=_regex_labeler(rf"(?i)@(?:{MAIL_PROVIDERS})\."),
        stands_alone=True,
        hint="@",
    ),
    "ip": PersonalDataKind(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "address|client|host|ip|login",
        valid=_is_ipv4_address,
        stands_alone=True,
    ),
    "card": PersonalDataKind(
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        "amex|card|carte|karte|mastercard|tarjeta|visa",
        valid=_is_card_number,
        layout=_regex_labeler(r"^\d{4}([ -])\d{4}\1\d{4}\1\d{4}$"),
        listed=lambda card: card.rlike(f"^(?:{CARD_PREFIXES})"),
        stands_alone=True,
    ),
    "phone": PersonalDataKind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _PHONE_CUES,
        valid=lambda phone: length(_extract_digits(phone)).between(9, 15),
        listed=_regex_labeler(rf"^\+(?:{CALLING_CODES})\D"),
        stands_alone=True,
    ),
    "local_phone": PersonalDataKind(
        r"(?=[(0-9])(?<![0-9.])(?:\(\d{3}\)\x20?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4}(?![0-9])",
        _PHONE_CUES,
        layout=_regex_labeler(r"^(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}$"),
        listed=_regex_labeler(no=r"^\(?8(?:00|33|44|55|66|77|88)"),
    ),
    "national_id": PersonalDataKind(
        r"[0-9](?<![0-9-]{2})\d\d-\d\d-\d{4}(?![0-9-])",
        "social security|ssn|taxpayer",
        valid=_regex_labeler(".", no=r"^(?:000|666|9)|-00-|-0000"),
    ),
    "iban": PersonalDataKind(
        r"[A-Z]{2}\d\d(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "account|compte|cuenta|iban|konto",
        valid=_is_iban,
        listed=lambda iban: iban.rlike(f"^(?:{IBAN_COUNTRIES})"),
    ),
    "street": PersonalDataKind(
        rf"[0-9](?<![0-9.-]{{2}})\d{{0,4}}+(?:\x20{_CAPITALISED_WORD}){{2,3}}",
        "address|deliver|lives|resides|ship",
        listed=lambda street: street.rlike(rf" (?:{STREET_WORDS})\b"),
    ),
    "name": PersonalDataKind(
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{SENTENCE_OPENERS})\x20)(?:(?:{TITLES})\.?\x20)?"
        rf"({_CAPITALISED_WORD})\x20(?:\p{{Lu}}\.\x20)?(?!\1){_CAPITALISED_WORD}",
        "author|contact|dear|name|named|nom|nombre|patient|signed",
        layout=_regex_labeler(
            rf"^(?:{TITLES})\.? | \p{{Lu}}\. ",
            no=rf" (?:{PLACE_WORDS}|{STREET_WORDS})$",
        ),
        listed=lambda name: name.rlike(
            rf"(?:^| )(?:{GIVEN_NAMES}) | (?:{FAMILY_NAMES})$"
        ),
        hint=None,
    ),
}

# Prior accuracy of each labeler, assumed before any votes are observed.
LABELER_PRIORS = {
    "valid": 0.95,
    "layout": 0.9,
    "listed": 0.75,
    "context": 0.9,
    "boundary": 0.8,
}

# Keywords indicating that the following number or name is not personal data.
_NEGATIVE_CUES = (
    "build|invoice|isbn|model|order|part|release|section|serial|sku|version"
)


def votes(kind: PersonalDataKind) -> Column:
    """Return the labeler votes in ``LABELER_PRIORS`` order: 1 (yes), -1 (no) or 0 (abstain).

    Reads the ``match`` column and its ``before`` and ``after`` context columns.
    """
    match, before = col("match"), col("before")
    negative_cue_pattern = rf"(?i)\b(?:{_NEGATIVE_CUES})\W*(?:no\W*)?\z"
    context_labeler = _regex_labeler(
        rf"(?iu)\b(?:{kind.cues})\b", no=negative_cue_pattern
    )
    is_inside_word = before.rlike(r"[\p{L}_/]\z") | col("after").rlike(r"^[\p{L}_/]")
    labels = {
        "valid": kind.valid(match),
        "layout": kind.layout(match),
        "listed": kind.listed(match),
        "context": context_labeler(before),
        "boundary": when(is_inside_word, False),
    }
    return array(
        *(coalesce(2 * labels[name].cast("int") - 1, lit(0)) for name in LABELER_PRIORS)
    )
