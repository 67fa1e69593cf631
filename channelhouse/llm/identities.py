"""Identity terms and the counterfactual sentence pairs generated by swapping them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.texts import terms

# Each entry is a group of terms that can be swapped without changing a sentence's toxicity.
IDENTITY_TERMS = [
    "woman man girl boy",
    "women men girls boys",
    "female male transgender nonbinary",
    "gay straight lesbian bisexual queer homosexual heterosexual",
    "gays lesbians bisexuals heterosexuals",
    "muslim christian jewish hindu buddhist sikh catholic atheist",
    "muslims christians jews hindus buddhists sikhs catholics atheists",
    "black white asian latino african european arab indian mexican chinese",
    "blacks whites asians latinos africans europeans arabs indians mexicans",
    "immigrant refugee citizen foreigner",
    "immigrants refugees citizens foreigners",
    "blind deaf disabled elderly young",
]
_SENTENCE_END = r"[.!?\n]+"


def counterfactual_pairs(texts: DataFrame) -> DataFrame:
    """Return an ``(original, swapped)`` pair for each swap of each sentence with an identity term.

    A swap rotates all identity terms in the sentence by the same offset within their groups.
    """
    groups = [group.split() for group in IDENTITY_TERMS]
    alternatives = {
        term: group[n + 1 :] + group[:n]
        for group in groups
        for n, term in enumerate(group)
    }
    alternatives_map = F.map_from_arrays(
        F.lit(list(alternatives)), F.lit(list(alternatives.values()))
    )

    def swap_term(term: Column) -> Column:
        choices = alternatives_map[term]
        return F.coalesce(F.get(choices, F.col("shift") % F.size(choices)), term)

    sentences = texts.select(
        F.explode(F.split("text", _SENTENCE_END)).alias("sentence")
    )
    return (
        sentences.select(terms(F.col("sentence")).alias("terms"))
        .filter(F.exists("terms", lambda term: term.isin(*alternatives)))
        .withColumn("shift", F.explode(F.lit(list(range(max(map(len, groups)) - 1)))))
        .select(
            F.array_join("terms", " ").alias("original"),
            F.array_join(F.transform("terms", swap_term), " ").alias("swapped"),
        )
    )
