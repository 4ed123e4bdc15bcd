"""Personal data in whole texts, found with column expressions only.

Regular expressions propose spans, validators confirm them (Luhn for cards, mod-97 for IBANs,
part and digit counts for the others), and words shortly before or after a span raise its score.
Spans of the base kinds (email, ip, card, phone) are always kept once confirmed; spans of the
added kinds (iban, ssn) are kept from :data:`LEAST_SCORE` on.

The distance to such a word leaves out other matches of the kind and short separators without
letters, so a word beside a list counts for all its items.

Positions are code points, the end exclusive, found from the lengths of the matches and of the
text between them. The patterns are possessive and start at the edge of a run of their
characters, so a long run is read once. Null counts as the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3

BASE_KINDS = ("email", "ip", "card", "phone")

# Length of an IBAN: the countries that use it, registered or only in practice.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
# An IBAN can begin inside what only looks like one, so its pattern consumes the first four characters and captures all.
IBAN_HEAD = 4
IBAN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())

# Kind: pattern, SQL condition on the matched text `v`, score, context words.
DETECTORS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              "true", 0.7, "mail|contact|write"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
           "forall(split(v, '[.]'), p -> p rlike '^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$')",
           0.6, "ip|host|server|address"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++",
             "length(translate(v, ' -', '')) between 13 and 19 and luhn_check(translate(v, ' -', ''))",
             0.7, "card|visa|credit|pay"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]",
              "length(translate(v, '+ ().-', '')) between 9 and 15", 0.6, "phone|call|tel|mobile"),
    "iban": (rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?=({IBAN})(?![A-Za-z0-9])).{{{IBAN_HEAD}}}",
             "aggregate(filter(split(concat(substr(translate(v, ' ', ''), 5), left(v, 4)), ''), c -> c != ''), 0, "
             "(a, c) -> pmod(if(c <= '9', a * 10 + ascii(c) - 48, a * 100 + ascii(c) - 55), 97)) = 1",
             0.6, "iban|account|bank"),
    "ssn": (r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
            "true", 0.3, "ssn|social security"),
}

# Found spans are gathered in blocks of so many, since adding to a long array copies it.
BLOCK = 64
SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", "\\x27") + "'"


def _scan(items: str, start: dict[str, str], kind: str, step: dict[str, str], found: str, when: str = "true") -> str:
    """SQL that walks over a filled array with a state `a` and gathers `found` of each item `p`, where `when` holds.

    Every step copies the state, so one that held all that is found would take quadratic time. The
    first walk only notes the state before each block of items, the second gathers block by block.
    """
    fields = lambda values: ", ".join(f"{value} as {name}" for name, value in values.items())
    state = lambda name: fields({key: f"{name}.{key}" for key in start})
    none = f"slice(array(struct({fields(start)})), 1, 0)"
    entries = (f"aggregate(blocks, struct({fields(start)}, {none} as entries), (o, block) -> aggregate(block, "
               f"struct({state('o')}), (a, p) -> struct({fields(step)}), a -> struct({state('a')}, "
               f"array_append(o.entries, struct({state('o')})) as entries)), o -> o.entries)")
    gathered = (f"aggregate(block, struct({state('e')}, cast(array() as array<{kind}>) as found), (a, p) -> struct("
                f"{fields(step)}, if({when}, array_append(a.found, {found}), a.found) as found), a -> a.found)")
    # Outer arrays of one element name what would else be computed again at each use.
    blocks = (f"transform(array({items}), all -> transform(sequence(0, cast(ceil(size(all) / {BLOCK}) as int) - 1), "
              f"n -> slice(all, n * {BLOCK} + 1, {BLOCK})))")
    return f"transform({blocks}, blocks -> flatten(zip_with(blocks, {entries}, (block, e) -> {gathered})))[0]"


def find_spans(text: str, kind: str) -> Column:
    """The confirmed spans of one kind in a text column, in order."""
    pattern, valid, score, words = DETECTORS[kind]
    group, consumed = (1, IBAN_HEAD) if kind == "iban" else (0, "length(p.v)")
    pairs = (f"zip_with(split({text}, {_quoted(pattern)}, -1), "
             f"regexp_extract_all({text}, {_quoted(pattern)}, {group}), (gap, v) -> struct(length(gap) as skipped, v, "
             f"if(length(gap) <= {CONTEXT_CHARS} and not gap rlike r'\\p{{L}}', '', gap) as words))")
    before = f"right(concat(a.before, p.words), {CONTEXT_CHARS})"
    placed = _scan(
        "pairs", {"at": "0", "before": "''"}, "struct<start:int,v:string,before:string,words:string>",
        {"at": f"a.at + p.skipped + if(p.v is null, 0, {consumed})", "before": before},
        f"struct(a.at + p.skipped as start, p.v as v, {before} as before, left(p.words, {CONTEXT_CHARS}) as words)")
    near = f"lower(concat(p.before, '|', a.after)) rlike {_quoted(words)}"
    span = (f"struct('{kind}' as kind, p.start as start, p.start + length(p.v) as end, "
            f"cast({score} + if({near}, {CONTEXT_SCORE}, 0) as double) as score)")
    # Backwards, so that the text after each span is known; the last entry is the text after all spans.
    scored = _scan(f"reverse({placed})", {"after": "''"}, SPAN,
                   {"after": f"left(concat(p.words, a.after), {CONTEXT_CHARS})"}, span,
                   f"exists(array(p.v), v -> v is not null and {valid})")
    # Most texts have no match of a kind, so all that they give is the text before none.
    scored = (f"transform(array({pairs}), pairs -> if(size(pairs) = 1, cast(array() as array<{SPAN}>), "
              f"reverse({scored})))[0]")
    if kind not in BASE_KINDS:
        scored = f"filter({scored}, s -> s.score >= {LEAST_SCORE})"
    return F.expr(f"cast({scored} as array<{SPAN}>)")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id and spans (kind, start, end, score), by kind and then by start."""
    texts = docs.select(F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text"))
    return texts.select(id_column, F.concat(*[find_spans("_text", kind) for kind in DETECTORS]).alias("spans"))
