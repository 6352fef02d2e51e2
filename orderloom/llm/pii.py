"""Information-theoretic PII sanitization (Sanchez and Batet, 2016).

The protected entities are the email addresses, IP addresses, card numbers and phone numbers in the
corpus. Masking them is not enough if a quasi-identifier, such as a name or postcode, still
identifies the subject. A term's disclosure risk is its pointwise mutual information (PMI) with an
entity, estimated from document co-occurrence, relative to the entity's information content. A term
above the threshold is generalized if its generalization stays below it, and redacted otherwise.

PMI overestimates the association for rare words, so a pair must also be statistically significant
under the log-likelihood ratio test (Dunning, 1993). Each identifier kind is also treated as an
entity, which pools the evidence for identifiers that are too rare to test individually.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.pii_patterns import (
    IDENTIFIER_PATTERNS,
    UNDELIMITED_NUMBER,
    extract_digits,
    find_identifiers,
    find_spans,
    sort_spans,
    let,
    replace_spans,
)
from orderloom.llm.rows import content_key, join_lookup, pack, unpack
from orderloom.operators.frames import (
    in_one_wave,
    materialize,
    with_columns_evaluated_once,
)

TERM = "term"
REMOVED = "[REDACTED]"

_LETTER = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Policy:
    """Configuration for PII sanitization.

    threshold: minimum fraction of an entity's information content that counts as disclosure.
    significance: significance level, corrected for multiple testing across entity-term pairs.
    broader: a small, manually maintained map of lowercase terms to generalizations, such as town
        to region. An unlisted term starting with a digit generalizes to its first two characters.
    everywhere: also sanitize disclosing terms in documents that contain no entity.
    """

    threshold: float = 0.9
    significance: float = 0.05
    broader: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = True


def _generalisation(term: Column, policy: Policy) -> Column:
    generalizations = F.create_map(*map(F.lit, chain(*policy.broader.items()))).cast(
        "map<string, string>"
    )
    is_code = F.ascii(term).between(ord("0"), ord("9")) & (F.length(term) > 2)
    masked = F.rpad(F.left(term, F.lit(2)), F.length(term), "*")
    return F.coalesce(generalizations[term], F.when(is_code, masked))


def _mask_placeholder(kind: Column) -> Column:
    return F.format_string("[%s]", F.upper(kind))


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(f"{_LETTER}+"), 0)
    )


def _blank_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a space."""
    blanks = F.transform(spans, lambda span: span.withField("replacement", F.lit(" ")))
    blanked = let(
        sort_spans(blanks), lambda sorted_spans: replace_spans(text, sorted_spans)
    )
    return F.when(F.size(spans) > 0, blanked).otherwise(text)


def _extract_context_terms(
    scanned: DataFrame, policy: Policy, *passthrough_cols: str
) -> DataFrame:
    """Explode each text's distinct non-identifier terms and their generalizations into `term`."""
    generalizations = F.array_compact(
        F.transform("terms", lambda term: _generalisation(term, policy))
    )
    may_generalize = F.lit(bool(policy.broader)) | (
        F.ascii(F.array_min("terms")) <= ord("9")
    )
    expanded_terms = F.when(
        may_generalize, F.array_union("terms", generalizations)
    ).otherwise(F.col("terms"))
    text = _blank_spans(F.col("row.text"), F.col("identifiers"))
    tokenized = with_columns_evaluated_once(scanned, terms=_extract_terms(text))
    return tokenized.select(*passthrough_cols, F.explode(expanded_terms).alias("term"))


def _extract_entity_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per `document` and distinct `entity` (an identifier or identifier kind)."""

    def normalize(span: Column) -> Column:
        digits = F.when(
            span["kind"].isin("card", "phone", UNDELIMITED_NUMBER),
            extract_digits(span["value"]),
        )
        return digits.otherwise(F.lower(span["value"]))

    values = F.transform("identifiers", normalize)
    kinds = F.transform("identifiers.kind", _mask_placeholder)
    return pii_docs.select(
        "document", F.explode(F.array_union(values, kinds)).alias("entity")
    )


def _document_frequencies(occurrences: DataFrame, key: str) -> DataFrame:
    """Compute each key's document frequency as `with_<key>`, given one row per document and key."""
    return materialize(
        in_one_wave(occurrences.groupBy(key).agg(F.count("*").alias(f"with_{key}")))
    )


def _log_likelihood_ratio(
    n_both: Column, n_entity: Column, n_term: Column, n_docs: Column
) -> Column:
    """Compute the log-likelihood ratio (G-test) statistic for independence from document counts."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)

    cell_sum = sum_xlogx(
        n_both, n_entity - n_both, n_term - n_both, n_docs - n_entity - n_term + n_both
    )
    return 2 * (
        cell_sum
        + sum_xlogx(n_docs)
        - sum_xlogx(n_entity, n_docs - n_entity, n_term, n_docs - n_term)
    )


def _critical_value(entities: DataFrame, vocab_size: int, policy: Policy) -> float:
    """Return the test's critical value, given each entity's maximum attainable statistic (`best`).

    The multiple testing correction counts only entities that can reach significance (Tarone, 1990),
    so that many single-occurrence identifiers do not reduce statistical power for the others.
    """
    histogram = entities.groupBy("best").count().collect()

    def corrected_cutoff(n_tested: int) -> float:
        return (
            NormalDist().inv_cdf(policy.significance / max(n_tested * vocab_size, 2))
            ** 2
        )

    def covers_testable_entities(n_tested: int) -> bool:
        return (
            sum(
                count
                for max_llr, count in histogram
                if max_llr >= corrected_cutoff(n_tested)
            )
            <= n_tested
        )

    return corrected_cutoff(
        bisect_left(
            range(sum(count for _, count in histogram)),
            True,
            key=covers_testable_entities,
        )
    )


def _score_disclosures(
    docs: DataFrame, pii_docs: DataFrame, policy: Policy
) -> DataFrame:
    mentions = _extract_entity_mentions(pii_docs)
    entities = _document_frequencies(mentions, "entity")
    terms = _document_frequencies(
        _extract_context_terms(_scan_identifiers(docs), policy), "term"
    )
    n_both, n_entity, n_term = map(F.col, ("with_both", "with_entity", "with_term"))
    n_docs = F.lit(docs.count())

    # The statistic peaks for a term in exactly the entity's documents, so this pruning is lossless.
    max_llr = _log_likelihood_ratio(n_entity, n_entity, n_entity, n_docs)
    critical_value = _critical_value(
        entities.select(max_llr.alias("best")), terms.count(), policy
    )
    testable_entities = entities.filter(max_llr >= critical_value)
    entities_by_doc = (
        join_lookup(mentions, testable_entities, ["entity"], "inner")
        .groupBy("document")
        .agg(F.collect_set(F.struct("entity", "with_entity")).alias("entities"))
    )
    cooccurrences = (
        _extract_context_terms(
            join_lookup(pii_docs, entities_by_doc, ["document"], "inner"),
            policy,
            "entities",
        )
        .select("term", F.inline("entities"))
        .groupBy("entity", "with_entity", "term")
        .agg(F.count("*").alias("with_both"))
        .join(terms.hint("merge"), "term")
        .filter(
            _log_likelihood_ratio(n_both, n_entity, n_term, n_docs) >= critical_value
        )
    )

    information_content = -F.log(n_entity / n_docs)
    pmi = information_content + F.log(n_both / n_term)
    scored = cooccurrences.select(
        "entity", "term", F.try_divide(pmi, information_content).alias("disclosure")
    )
    return scored.filter(F.col("disclosure") >= policy.threshold)


def _pack_with_document_key(docs: DataFrame) -> DataFrame:
    return pack(docs, document=content_key("doc_id", "text"))


def _scan_identifiers(docs: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        _pack_with_document_key(docs), identifiers=find_identifiers(F.col("row.text"))
    )


def find_disclosures(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return significant (`entity`, `term`) pairs whose `disclosure` meets the policy threshold.

    A disclosure of 1 means that every document containing the term also contains the entity. A term
    that discloses no individual identifier is listed with the kinds it discloses, such as `[EMAIL]`.
    """
    pii_docs = materialize(_scan_identifiers(docs).filter(F.size("identifiers") > 0))
    disclosures = materialize(_score_disclosures(docs, pii_docs, policy))
    is_kind = F.col("entity").like("[%")
    per_identifier = disclosures.filter(~is_kind)
    return per_identifier.unionByName(
        disclosures.filter(is_kind).join(per_identifier.select("term"), "term", "anti")
    )


def _build_replacements(disclosures: DataFrame, policy: Policy) -> DataFrame:
    """Build a lookup table from each disclosing `term` to its `replacement`."""
    terms = materialize(disclosures.select("term").distinct())
    unsafe_terms = terms.select(
        F.col("term").alias("broader"), F.lit(True).alias("unsafe")
    )
    candidates = terms.withColumn("broader", _generalisation(F.col("term"), policy))
    replacement = F.coalesce(
        F.when(F.isnull("unsafe"), F.col("broader")), F.lit(REMOVED)
    )
    flagged = join_lookup(candidates, unsafe_terms, ["broader"])
    return flagged.select("term", replacement.alias("replacement"))


def _collect_redaction_spans(
    text: Column, identifiers: Column, replacements: Column
) -> Column:
    """Return identifier spans, plus undelimited numbers and mapped terms no other span covers."""

    def add_placeholder(span: Column) -> Column:
        return span.withField("replacement", _mask_placeholder(span["kind"]))

    def add_replacement(span: Column) -> Column:
        return span.withField("replacement", replacements[F.lower(span["value"])])

    word_spans = find_spans(F.when(replacements.isNotNull(), text), TERM, f"{_LETTER}+")
    term_spans = F.filter(
        F.transform(word_spans, add_replacement),
        lambda span: span["replacement"].isNotNull(),
    )
    sorted_spans = sort_spans(
        F.concat(F.transform(identifiers, add_placeholder), term_spans)
    )
    return F.filter(
        sorted_spans,
        lambda span: span["kind"].isin(*IDENTIFIER_PATTERNS)
        | (span["end"] > span["covered"]),
    )


def sanitize(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add `sanitized`, the text with PII redacted, and `spans`, the ranges that were replaced.

    `spans` lists `kind`, `start`, `end` and `replacement` in text order. Identifiers become
    `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`, or `[NUMBER]` when adjacent to other digits.
    Disclosing terms have kind `term` and are replaced whether or not an identifier is nearby.
    Texts are shuffled only if the matches are too large to broadcast.

    Null and empty texts have no spans and are unchanged. IDs may be null or duplicated, and
    duplicate rows are preserved. Input columns named `sanitized` or `spans` are overwritten, and
    empty input produces empty output.
    """
    scanned = _scan_identifiers(docs)
    text = F.col("row.text")
    pii_docs = materialize(scanned.filter(F.size("identifiers") > 0))
    replacements = _build_replacements(
        _score_disclosures(docs, pii_docs, policy), policy
    )

    docs_in_scope = _pack_with_document_key(docs) if policy.everywhere else pii_docs
    doc_terms = docs_in_scope.select(
        "document", F.explode(_extract_terms(text)).alias("term")
    )
    replacements_by_doc = (
        join_lookup(doc_terms, replacements, ["term"], "inner")
        .groupBy("document")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("term", "replacement"))).alias(
                "terms"
            )
        )
    )
    docs_with_spans = with_columns_evaluated_once(
        join_lookup(scanned, replacements_by_doc, ["document"]),
        spans=_collect_redaction_spans(text, F.col("identifiers"), F.col("terms")),
    )
    return unpack(
        docs_with_spans,
        sanitized=replace_spans(text, F.col("spans")),
        spans=F.transform("spans", lambda span: span.dropFields("value", "covered")),
    )
