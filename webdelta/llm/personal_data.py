"""Personal data in texts: fixed patterns, and secrets judged by weak labelers.

E-mail addresses, IP addresses, card and phone numbers are found by patterns
and always kept.  Tokens that mix letters and digits may be secrets such as
keys or passwords.  Three labelers vote on each: the form of the token
(regular expressions), the name in front of it (a gazetteer), and whether it
is assigned to that name (context).  Expectation-maximisation over the whole
corpus estimates how reliable each labeler is and how likely each token is a
secret, and these likelihoods train a classifier on the token's own features,
which decides in the end.

Only DataFrame functions touch the texts.  The corpus is reduced to counts
per combination of votes and features, a few hundred at most, before anything
reaches the driver.

A null text counts as empty and has no spans.  Repeated rows are treated
alike, and a corpus without candidates gives a classifier that rests on its
prior.  Positions count code points from zero, the end excluded.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The patterns begin where a run of allowed characters begins, or where the last match ended: any later
# start within the run would fail or be a part of the same match.  Possessive quantifiers never go back,
# which changes no match and keeps long texts from exhausting the stack.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Web tokens with their parts joined by dots, and tokens of 12 characters or more, or 8 right after NAME=, with both
# letters and digits.  Equals signs only end a token, and a full stop follows it only where no host or file name goes on.
TOKEN = (r"(?<![A-Za-z0-9_/+.@-])(?:eyJ[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++){2,4}+"
         r"|(?:(?<=[A-Za-z0-9_]=)(?=[A-Za-z0-9_/+=-]{8})|(?=[A-Za-z0-9_/+=-]{12}))"
         r"(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]++={0,2}+)"
         r"(?![A-Za-z0-9_/+=@-]|\.[A-Za-z0-9_@-])")

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

# Names in front of a value that tell it is secret, or that it is harmless.
SECRET_NAMES = "token|secret|password|passwd|pwd|passphrase|api[_-]?key|access[_-]?key|private[_-]?key|key|auth|bearer|credential|credentials"
HARMLESS_NAMES = "commit|sha|sha1|sha256|md5|checksum|digest|revision|version|build|isbn|model|part|page|figure"
# Forms of keys and hashes: plain hexadecimal of usual lengths, and prefixes that services give their keys.
SECRET_FORMS = (r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|AKIA[0-9A-Z]{16}|gh[opsru]_[A-Za-z0-9]{36}"
                r"|sk[-_][A-Za-z0-9_-]{20,}|xox[abp]-[A-Za-z0-9-]{10,}|eyJ[A-Za-z0-9_.-]{10,})$")
HARMLESS_FORMS = r"^(?:[A-Za-z]+[-_/]?[0-9]{1,4}|[0-9]{1,4}[-_/]?[A-Za-z]+|[A-Za-z]+(?:[-_/][A-Za-z0-9]{1,8})+)$"
LABELERS = ("form", "name", "context")
FEATURES = ("length", "digits", "hexadecimal", "mixed_case", "parts", "quoted", "named", "assigned")
CONTEXT_CHARS = 40
BLOCK_MATCHES = 256


def _found(text: Column, pattern: str) -> Column:
    """Matches with their start, and the text around them: array of (start, end, value, before)."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value")),
                     lambda pair: pair["value"].isNotNull())
    spans = "array<struct<start:int,end:int,value:string,before:string>>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def join(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value"), s["before"].alias("before")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["spans"], moved).alias("spans"))

    def placed(own: Column) -> Column:
        # Each step copies the spans found so far, so they are first placed within short blocks of matches.
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(own) / BLOCK_MATCHES).cast("int")),
                             lambda i: F.aggregate(F.slice(own, i * BLOCK_MATCHES + 1, BLOCK_MATCHES), empty, place))
        return F.aggregate(blocks, empty, join, lambda done: done["spans"])

    return F.get(F.transform(F.array(pairs), placed), F.lit(0))  # as the variable of a lambda, pairs are found once


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """The check digit of card numbers: from the right, every second digit counts double."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.floor(d.cast("int") / 5).cast("int") + 2 * d.cast("int") % 10))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(n.between(16, 19), _passes_luhn(value)).otherwise(False)
    if kind == "phone":
        return n.between(8, 15)
    return F.lit(True)


def pattern_spans(text: Column, kind: str) -> Column:
    """Valid spans of one of ``KINDS``; texts without the character the pattern needs skip the search."""
    pattern = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}[kind]
    needed = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))
    return F.filter(_found(F.when(needed, text).otherwise(""), pattern), lambda span: _is_valid(kind, span["value"]))


def _votes(value: Column, before: Column) -> dict[str, Column]:
    """Each labeler's vote: 1 secret, 0 harmless, -1 no opinion."""
    name = r"(?i)(?:^|[^A-Za-z])(?:{})[\x20\"':=]*$"
    vote = lambda yes, no: F.when(yes, 1).when(no, 0).otherwise(-1)
    return {
        "form": vote(value.rlike(SECRET_FORMS), value.rlike(HARMLESS_FORMS)),
        "name": vote(before.rlike(name.format(SECRET_NAMES)), before.rlike(name.format(HARMLESS_NAMES))),
        "context": vote(before.rlike(r"[:=]\x20*[\"']?$"), before.rlike(r"[\p{L},.]\x20$")),
    }


def _features(value: Column, before: Column) -> dict[str, Column]:
    """Features of a token, each a small whole number."""
    return {
        "length": F.least(F.floor(F.length(value) / 10), F.lit(5)).cast("int"),
        "digits": F.floor(4 * F.length(_digits(value)) / F.length(value)).cast("int"),
        "hexadecimal": value.rlike("^[0-9a-fA-F]+$").cast("int"),
        "mixed_case": (value.rlike("[a-z]") & value.rlike("[A-Z]")).cast("int"),
        "parts": F.least(F.size(F.split(value, "[-_/]")), F.lit(4)),
        "quoted": before.rlike("[\"']$").cast("int"),
        "named": _votes(value, before)["name"], "assigned": _votes(value, before)["context"],
    }


def _tokens(text: Column) -> Column:
    return _found(F.when(text.rlike("[0-9]"), text).otherwise(""), TOKEN)


@dataclass
class SecretClassifier:
    """Log-odds that a token is a secret: a prior and a weight for each value of each feature."""

    prior: float
    weights: dict[str, dict[int, float]]
    reliabilities: dict[str, dict[int, float]]

    def accepts(self, value: Column, before: Column) -> Column:
        odds = F.lit(self.prior)
        for name, feature in _features(value, before).items():
            known = self.weights.get(name)
            if known:
                table = F.create_map(*[F.lit(x) for pair in sorted(known.items()) for x in pair])
                odds = odds + F.coalesce(F.try_element_at(table, feature), F.lit(0.0))
        return odds > 0


def estimate(counts: dict[tuple[tuple[int, ...], tuple[int, ...]], int], rounds: int = 50,
             trust: float = 0.8, prior_weight: float = 10.0) -> SecretClassifier:
    """Expectation-maximisation over counted (votes, features) combinations.

    Labelers start as right in ``trust`` of their votes, and that belief weighs
    as much as ``prior_weight`` tokens, so tiny or one-sided corpora do not
    turn a labeler's meaning round.
    """
    start = [{1: {1: trust, 0: 1 - trust}, 0: {1: 1 - trust, 0: trust}} for _ in LABELERS]
    chance, says = 0.5, start
    secret: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes, _ in counts:
            yes, no = chance, 1 - chance
            for labeler, vote in zip(says, votes):
                if vote >= 0:
                    yes, no = yes * labeler[1][vote], no * labeler[0][vote]
            secret[votes] = yes / (yes + no)
        total = sum(counts.values())
        chance = (sum(n * secret[v] for (v, _), n in counts.items()) + prior_weight / 2) / (total + prior_weight)
        says = []
        for j in range(len(LABELERS)):
            sums = {truth: {vote: prior_weight * start[j][truth][vote] for vote in (0, 1)} for truth in (0, 1)}
            for (votes, _), n in counts.items():
                if votes[j] >= 0:
                    sums[1][votes[j]] += n * secret[votes]
                    sums[0][votes[j]] += n * (1 - secret[votes])
            says.append({truth: {vote: s / sum(by_vote.values()) for vote, s in by_vote.items()}
                         for truth, by_vote in sums.items()})
    mass = [defaultdict(lambda: [1.0, 1.0]) for _ in FEATURES]
    for (votes, features), n in counts.items():
        for own, feature in zip(mass, features):
            own[feature][0] += n * secret[votes]
            own[feature][1] += n * (1 - secret[votes])
    weights = {}
    for name, own in zip(FEATURES, mass):
        yes, no = (sum(pair[i] for pair in own.values()) for i in (0, 1))
        weights[name] = {value: math.log(pair[0] / yes) - math.log(pair[1] / no) for value, pair in own.items()}
    return SecretClassifier(math.log(chance / (1 - chance)), weights,
                            {name: {truth: own[truth][truth] for truth in (0, 1)} for name, own in zip(LABELERS, says)})


def train_secret_classifier(docs: DataFrame) -> SecretClassifier:
    """Learn from all texts of ``docs`` what tokens are secrets."""
    tokens = docs.select(F.explode(_tokens(F.col("text"))).alias("token")).select("token.value", "token.before")
    value, before = F.col("value"), F.col("before")
    combined = tokens.select(
        *[vote.alias(f"vote_{name}") for name, vote in _votes(value, before).items()],
        *[feature.alias(name) for name, feature in _features(value, before).items()])
    rows = combined.groupBy(*combined.columns).count().collect()
    n = len(LABELERS)
    return estimate({(tuple(row[:n]), tuple(row[n:-1])): row["count"] for row in rows})


def with_spans(docs: DataFrame, classifier: SecretClassifier, column: str = "spans") -> DataFrame:
    """Add an array of (kind, start, end), by kind in the order of ``KINDS``, then secrets, then by start."""
    text = F.coalesce(F.col("text"), F.lit(""))
    secrets = F.filter(_tokens(text), lambda t: classifier.accepts(t["value"], t["before"]))
    as_kind = lambda kind, spans: F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return docs.withColumn(column, F.concat(
        *[as_kind(kind, pattern_spans(text, kind)) for kind in KINDS], as_kind(SECRET, secrets)))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    ordered = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def cut(done: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], F.concat(done["pieces"], F.array(piece))).otherwise(done["pieces"]).alias("pieces"))

    joined = F.aggregate(ordered, begin, cut, lambda done: F.concat(
        F.array_join(done["pieces"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)
