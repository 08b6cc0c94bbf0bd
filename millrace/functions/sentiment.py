"""Sentiment scoring for English text, from -1 (negative) to 1 (positive)."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, evaluate_once
from millrace.functions.numbers import or_zero
from millrace.operators.joins import lookup_join
from millrace.operators.reshape import project

# Default word lists for ``word_list_score``.
POSITIVE_WORDS = (
    "great",
    "good",
    "awesome",
    "amazing",
    "excellent",
    "love",
    "best",
    "fantastic",
)
NEGATIVE_WORDS = ("bad", "terrible", "worst", "hate", "awful", "poor", "disappointing")


def word_list_score(
    text: ColumnOrName,
    positive: Sequence[str] = POSITIVE_WORDS,
    negative: Sequence[str] = NEGATIVE_WORDS,
) -> Column:
    """Return ``(P - N) / (P + N)`` for P positive and N negative word matches, or 0 if nothing matches.

    Words are matched as case-insensitive substrings, and each word counts at most once.
    """
    lower_text = F.lower(text)

    def count_matches(words: Sequence[str]) -> Column:
        distinct_words = dict.fromkeys(word.lower() for word in words)
        return _balanced_sum(
            [lower_text.contains(word).cast("int") for word in distinct_words]
        )

    positive_count = count_matches(positive)
    negative_count = count_matches(negative)
    return or_zero(
        F.try_divide(positive_count - negative_count, positive_count + negative_count)
    )


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns as a balanced expression tree, so that long word lists do not overflow the planner's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else F.lit(0)
    middle = len(terms) // 2
    return _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])


@dataclass(frozen=True)
class PolarityModel:
    """A lexicon-based sentiment model with emphasis and negation rules.

    ``polarity`` maps each score to its words, and ``emphasis`` maps each multiplier to the modifiers that
    apply it to the next word. Word lists are space-separated. A word's score is multiplied by
    ``negation_factor`` if one of ``negations`` occurs in the preceding ``negation_reach`` words, since
    "not great" is milder than "awful". A text's score is the mean over its words found in the lexicon.
    """

    polarity: Mapping[float, str]
    emphasis: Mapping[float, str]
    negations: str
    negation_reach: int = 2
    negation_factor: float = -0.5

    def score(self, text: ColumnOrName, polarities: Column | None = None) -> Column:
        """Return the polarity of the text, or 0 if it is null or has no lexicon matches.

        ``polarities`` is an optional word-to-polarity map column that replaces the model's lexicon.
        """
        return or_zero(
            evaluate_once(
                evaluate_once(
                    _tokenize(text), lambda words: self._word_scores(words, polarities)
                ),
                _mean,
            )
        )

    def scored_by(
        self, lexicon_df: DataFrame, df: DataFrame, scores: Mapping[str, str]
    ) -> DataFrame:
        """Add sentiment score columns to ``df`` using a lexicon table of any size.

        ``scores`` maps output column names to input text columns. ``lexicon_df`` has ``word`` and ``polarity``
        columns; the polarities of duplicate words are averaged.
        """
        polarity_df = lexicon_df.groupBy(F.lower("word").alias("word")).agg(
            F.avg("polarity").alias("polarity")
        )
        all_text = F.concat_ws(" ", *scores.values())
        keyed_df = df.withColumn("_texts", F.sha2(all_text, 256))
        matched_df = lookup_join(
            keyed_df.select("_texts", F.explode(_tokenize(all_text)).alias("word")),
            polarity_df,
            ["word"],
        )
        lookup_df = matched_df.groupBy("_texts").agg(
            F.collect_set(F.struct("word", "polarity")).alias("_grades")
        )
        score_columns = {
            name: self.score(text, F.map_from_entries("_grades"))
            for name, text in scores.items()
        }
        return project(
            lookup_join(keyed_df, lookup_df, ["_texts"], "left"),
            *df.columns,
            **score_columns,
        )

    def _word_scores(self, words: Column, polarities: Column | None) -> Column:
        def apply_modifiers(base_score: Column, index: Column) -> Column:
            preceding_words = F.array(
                *[
                    F.get(words, index - offset)
                    for offset in range(1, self.negation_reach + 1)
                ]
            )
            is_negated = F.arrays_overlap(
                preceding_words, F.lit(self.negations.split())
            )
            emphasis = F.coalesce(
                F.get(_lookup_word_scores(preceding_words, self.emphasis), 0),
                F.lit(1.0),
            )
            adjusted = (
                base_score
                * emphasis
                * F.when(is_negated, self.negation_factor).otherwise(1.0)
            )
            return F.when(
                base_score.isNotNull(),
                F.greatest(F.lit(-1.0), F.least(F.lit(1.0), adjusted)),
            )

        if polarities is None:
            base_scores = _lookup_word_scores(words, self.polarity)
        else:
            base_scores = F.transform(words, lambda word: polarities[word])
        return F.array_compact(F.transform(base_scores, apply_modifiers))


def _tokenize(text: ColumnOrName) -> Column:
    return F.split(F.lower(F.regexp_replace(text, "['’]", "")), r"(?U)\P{Alnum}+")


def _lookup_word_scores(words: Column, lexicon: Mapping[float, str]) -> Column:
    """Map each word in an array to its score, or to null if it is not in the lexicon.

    The lookup is built as a SQL string because the Column API would need a JVM call for every word.
    """

    def in_predicate(word_list: str) -> str:
        quoted = ", ".join(f"'{word}'" for word in word_list.split() if word.isalnum())
        return f"word IN ({quoted or 'NULL'})"

    cases = " ".join(
        f"WHEN {in_predicate(word_list)} THEN {score:f}D"
        for score, word_list in lexicon.items()
    )
    lookup_sql = f"word -> IF({in_predicate(' '.join(lexicon.values()))}, CASE {cases} END, NULL)"
    return F.call_function("transform", words, F.expr(lookup_sql))


def _mean(scores: Column) -> Column:
    return F.try_divide(
        F.aggregate(scores, F.lit(0.0), lambda total, score: total + score),
        F.size(scores),
    )


def add_inflections(words: str) -> str:
    """Expand space-separated regular verbs or nouns with their -s, -ed and -ing forms."""
    forms = []
    for word in words.split():
        stem = re.sub(r"(?<=[^aeiou])y\Z", "ie", word)
        plural = stem + ("es" if stem.endswith(("s", "sh", "ch", "x")) else "s")
        forms += [
            word,
            plural,
            stem.removesuffix("e") + "ed",
            re.sub(r"(?<!e)e\Z", "", word) + "ing",
        ]
    return " ".join(forms)


# A small general-purpose model for news text, with manually assigned scores.
NEWS_MODEL = PolarityModel(
    polarity={
        1.0: "awesome best brilliant excellent flawless magnificent outstanding perfect superb wonderful "
        + add_inflections("triumph"),
        0.75: "amazing beautiful fantastic great happy impressive remarkable successful "
        + add_inflections(
            "breakthrough celebrate delight love soar succeed success thrill thrive victory"
        ),
        0.5: """better confident exciting glad good healthy hopeful nice optimistic popular positive promising safe
            strong win winner winning wins won """
        + add_inflections(
            "benefit boom boost enjoy gain improve praise profit progress rally recovery rescue welcome"
        ),
        0.25: "calm clean easy fair fine fresh growth helpful interesting peace solid stable useful "
        + add_inflections("agree hope"),
        -0.25: "difficult tense uncertain unclear "
        + add_inflections("concern delay doubt risk slow struggle warn"),
        -0.5: "angry bad broken lost negative poor sad unfair weak worse wrong "
        + add_inflections(
            "conflict damage decline fail fear harm injure lose loss problem shortage slump threat trouble worry"
        ),
        -0.75: "bankrupt corrupt crisis cruel dangerous deadly panic toxic violent "
        + add_inflections(
            "collapse crash disappoint failure fraud hate kill plunge scandal"
        ),
        -1.0: "appalling awful catastrophic horrible terrible tragic worst "
        + add_inflections("catastrophe devastate disaster tragedy"),
    },
    emphasis={
        1.3: "absolutely deeply extremely highly incredibly really so totally truly very",
        0.6: "fairly mildly partly rather slightly somewhat",
    },
    negations="arent barely cannot cant didnt doesnt dont hardly isnt never no not wasnt without wont",
)
