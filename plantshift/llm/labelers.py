"""Candidate PII span detection, and the regex, gazetteer and context labelers that vote on each span.

Everything is built from column expressions. The patterns use possessive quantifiers and look-behinds to run in linear
time without stack growth on long runs of letters or digits; these do not change what matches.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantshift.llm.spans import let, prefix_scan

CONTEXT_CHARS = 32

# Prior accuracy of each labeler, in the order of the votes array.
LABELER_PRIORS = {
    "format": 0.8,
    "boundary": 0.8,
    "gazetteer": 0.7,
    "stop_list": 0.95,
    "cue": 0.9,
    "counter_cue": 0.95,
}
# Span features passed to the final classifier in addition to the votes.
SPAN_FEATURES = ("assigned", "starts_line", "long")

# Gazetteers and context words, as regex alternatives.
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andrea|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|Elizabeth|Emily|Emma|"
    "Fatima|François|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Jürgen|Karen|"
    "Klaus|Laura|Linda|Lucas|Luis|Manuel|Maria|María|Marie|Mark|Mary|Michael|Michel|Mohammed|Monika|Nathalie|Olivia|"
    "Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|Wei|William"
)
NAME_CUES = "mr|mrs|ms|mx|dr|prof|dear|herr|frau|mme|madame|monsieur|sr|sra|señor|señora|name|patient|signed"
PLACE_AND_ORG_WORDS = "Airport|Avenue|Bank|City|College|Company|Hospital|Inc|Lake|Ltd|Museum|Road|Street|University"
STREET_WORDS = "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|Square|St|Street|Terrace|Way"
KEY_PREFIXES = "AIza|AKIA|ASIA|gh[opsu]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-"
NEGATIVE_CUES = "build|checksum|commit|invoice|isbn|md5|order|release|section|serial|sha1|sha256|sku|uuid|version"
SECRET_CUES = "bearer|key|passphrase|passwd|password|passwort|pwd|secret|token"
PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"


@dataclass(frozen=True)
class PiiDetector:
    """Rules for finding and labelling candidate spans of one PII type.

    ``well_formed`` validates the format or checksum, ``listed`` and ``stop_list`` are gazetteer patterns for the value,
    and ``cues`` are context words that precede it. Texts that do not match the ``needs`` prefilter are skipped. Matches
    of a ``base`` detector are PII if and only if they are well formed, regardless of the other labelers.

    Accuracy estimation assumes independent labeler errors, so a gazetteer must not just duplicate the format check.
    """

    kind: str
    pattern: str
    cues: str
    listed: str | None = None
    well_formed: Callable[[Column], Column] | None = None
    stop_list: str | None = None
    needs: str | None = "[0-9]"
    base: bool = False

    def candidates(self, text: Column, detector_index: int) -> Column:
        """Return leftmost non-overlapping matches as an array of ``start, finder, end, votes, traits``; null if none."""

        def build_spans(values: Column, gaps: Column) -> Column:
            ends = prefix_scan(
                F.transform(
                    values, lambda value, i: F.length(gaps[i]) + F.length(value)
                ),
                operator.add,
            )
            return F.transform(
                ends,
                lambda end, i: let(
                    F.right(gaps[i], F.lit(CONTEXT_CHARS)),
                    lambda left_context: F.struct(
                        (end - F.length(values[i])).alias("start"),
                        F.lit(detector_index).alias("finder"),
                        end.alias("end"),
                        self._votes(
                            values[i], left_context, F.left(gaps[i + 1], F.lit(2))
                        ).alias("votes"),
                        _extract_span_features(values[i], left_context).alias("traits"),
                    ),
                ),
            )

        def locate_matches(values: Column) -> Column:
            return F.when(
                F.size(values) > 0,
                let(
                    F.split(text, self.pattern), lambda gaps: build_spans(values, gaps)
                ),
            )

        return let(F.regexp_extract_all(text, F.lit(self.pattern), 0), locate_matches)

    def _votes(
        self, value: Column, left_context: Column, right_context: Column
    ) -> Column:
        """Return labeler votes: 1 for PII, -1 for non-PII, 0 to abstain.

        Gazetteers are incomplete, so the gazetteer labeler never votes -1 after a cue.
        """
        cue_vote = _vote(left_context.rlike(_build_cue_pattern(self.cues)), 1)
        votes = {
            "format": (
                _vote(self.well_formed(value), 1, -1) if self.well_formed else F.lit(0)
            ),
            "boundary": _vote(
                left_context.rlike(r"[\p{L}0-9/]\z")
                | right_context.rlike(r"^(?:[\p{L}/]|[.,][0-9])"),
                -1,
            ),
            "gazetteer": (
                _vote(value.rlike(self.listed), 1, cue_vote - 1)
                if self.listed
                else F.lit(0)
            ),
            "stop_list": (
                _vote(value.rlike(self.stop_list), -1) if self.stop_list else F.lit(0)
            ),
            "cue": cue_vote,
            "counter_cue": _vote(
                left_context.rlike(_build_cue_pattern(NEGATIVE_CUES)), -1
            ),
        }
        return F.array(*(votes[labeler] for labeler in LABELER_PRIORS))


def _vote(condition: Column, then: int, otherwise: Column | int = 0) -> Column:
    return F.when(condition, then).otherwise(otherwise)


def _build_cue_pattern(cues: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W+(?:address|at|by|id|is|me|no|number|on|us))*\W*\z"


def _extract_span_features(value: Column, left_context: Column) -> Column:
    features = {
        "assigned": left_context.rlike(r"[:=]\s*[\"']?\z"),
        "starts_line": left_context.rlike(r"(?:^|\n)\z"),
        "long": F.length(value) >= 24,
    }
    return F.array(*(features[name].cast("int") for name in SPAN_FEATURES))


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    digits = F.reverse(_extract_digits(value))
    terms = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return F.size(digits).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    )


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: move the first four characters to the end, map A = 10, and expect 1 mod 97."""
    rotated = F.regexp_extract_all(
        F.regexp_replace(value, "^(....)(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    numbers = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def _looks_random(value: Column) -> Column:
    transitions = F.regexp_count(value, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]"))
    return (transitions >= 3) | value.rlike(f"^(?:{KEY_PREFIXES})")


def _has_frequent_case_changes(value: Column) -> Column:
    """Check for frequent uppercase/lowercase/digit transitions, which distinguish Base64 from paths made of words."""
    transitions = F.regexp_count(
        value, F.lit("[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])")
    )
    return (4 * transitions >= F.length(value)) & (
        20 * F.regexp_count(value, F.lit("[a-z]{5,}+")) < F.length(value)
    )


PII_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        listed=r"(?i)\.(?:com|edu|gov|info|net|org|[a-z]{2})$",
        cues="contact|correo|courriel|e-?mail|from|mail|mailto|to",
        well_formed=lambda value: value.isNotNull(),
        stop_list="(?i)^(?:no-?reply|postmaster|webmaster)@",
        needs="@",
        base=True,
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        listed=r"^(?:[1-9][0-9]?|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
        cues="client|from|host|ip|server",
        well_formed=_is_ip_address,
        stop_list=r"^(?:0|127|255)\.",
        base=True,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        listed="^(?:2[2-7]|3[04-8]|4|5[1-5]|6[0245])[0-9 -]{12}",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        well_formed=_is_card_number,
        base=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        listed=r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
        cues=PHONE_CUES,
        well_formed=lambda value: F.size(_extract_digits(value)).between(10, 15),
        base=True,
    ),
    PiiDetector(
        "phone",
        r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        cues=PHONE_CUES,
        well_formed=lambda value: value.rlike(r"^\(?[2-9][0-9]{2}\W+[2-9]"),
        stop_list=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiDetector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="social security|ssn",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    PiiDetector(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        listed="^(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE)",
        cues="account|compte|cuenta|iban|konto",
        well_formed=_is_iban,
    ),
    PiiDetector(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        listed=f"^(?:{KEY_PREFIXES})",
        cues=SECRET_CUES,
        well_formed=_looks_random,
    ),
    PiiDetector(
        "secret",
        r"(?<![\w/+.-])(?=[A-Za-z0-9]*+[/+])[A-Za-z0-9/+]{32,}+={0,2}",
        cues=SECRET_CUES,
        well_formed=_has_frequent_case_changes,
        needs="[/+]",
    ),
    PiiDetector(
        "secret",
        rf"(?<=[:= \"'])(?<=(?i:{SECRET_CUES})[\"']? ?[:=] ?[\"']?)[^\s\"']{{6,}}+",
        cues=SECRET_CUES,
        well_formed=lambda value: value.rlike(r"\p{L}") & value.rlike("[0-9!#%&*@^]"),
        stop_list=rf"(?i)^(?:[$<{{\[/]|(?:\*+|[\p{{L}}._-]++)(?:[(\[]|\W?$))",
        needs="[:=]",
    ),
    PiiDetector(
        "address",
        r"(?<![0-9.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+",
        listed=f" (?:{STREET_WORDS})(?: |$)",
        cues="address|adresse|lives|resides|ship to",
    ),
    PiiDetector(
        "person",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?= \p{Lu})"
        + rf"(?<!\b(?iu:{NAME_CUES}))"
        + r"(?: \p{Lu}\p{Ll}++){1,3}+",
        listed=f"(?:^| )(?:{GIVEN_NAMES}) ",
        cues=NAME_CUES,
        stop_list=f" (?:{PLACE_AND_ORG_WORDS})(?: |$)",
        needs=None,
    ),
)


@cache
def all_candidates(column: str) -> Column:
    """Return a text column's candidate spans from all ``PII_DETECTORS``, tagged by detector index. Null text has none.

    The expression is cached because it takes seconds to build.
    """
    text, span_arrays = F.col(column), []
    for prefilter in dict.fromkeys(detector.needs for detector in PII_DETECTORS):
        spans = [
            detector.candidates(text, i)
            for i, detector in enumerate(PII_DETECTORS)
            if detector.needs == prefilter
        ]
        span_arrays.append(
            F.when(text.rlike(prefilter), _concat_non_null_arrays(spans))
            if prefilter
            else _concat_non_null_arrays(spans)
        )
    return _concat_non_null_arrays(span_arrays)


def _concat_non_null_arrays(arrays: list[Column]) -> Column:
    return F.flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))
