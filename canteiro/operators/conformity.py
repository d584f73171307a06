"""Bringing landed labels to the registries' spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canteiro.operators.underwriting import broadcast_checked
from canteiro.session import materialize

# Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def spelling_key(text: str) -> Column:
    """Equal for texts that differ only in outer white space, case or Unicode form.

    The collation takes composed and decomposed accents as equal; lower case
    comes first, since it tells cases apart. It would pass over control and
    format characters, so texts that hold any have no key.
    """
    trimmed = F.btrim(F.col(text), F.lit(WHITE_SPACE))
    return F.collate(F.when(~trimmed.rlike(r"[\p{Cc}\p{Cf}]"), F.lower(trimmed)), "UNICODE")


def spellings(rows: DataFrame, registry: DataFrame, name: str, also: tuple[str, ...] = ()) -> DataFrame:
    """Each text of the column ``name`` that matches an entry of ``registry``, with that ``entry``.

    The entry holds ``name`` and ``also``; if two have the same key, the first
    in text order counts. Only distinct texts are compared by collation, so the
    rows themselves can be joined by the exact text.
    """
    entries = (registry.withColumn("entry_key", spelling_key(name)).groupBy("entry_key")
               .agg(F.min(F.struct(name, *also)).alias("entry")))
    texts = rows.select(name).distinct().withColumn("entry_key", spelling_key(name))
    return materialize(rows.sparkSession, texts.join(entries, "entry_key").select(name, "entry"))


def conform_proposals(raw: DataFrame, cities: DataFrame, standards: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Raw proposals in the registries' spelling, with the number of columns corrected.

    City, standard and scenario take the spelling of the entry that they match;
    a matched city also sets state and region. Postal codes of eight digits get
    their hyphen. Everything else, and every row, stays as it landed. A second
    run finds nothing to correct.
    """
    corrected = ["cidade_obra", "uf_obra", "regiao_incc", "padrao_acabamento", "cenario_viabilidade", "cep"]
    registries = [(cities, "cidade_obra", ("uf_obra", "regiao_incc")), (standards, "padrao_acabamento", ()),
                  (scenarios, "cenario_viabilidade", ())]
    rows = raw.withColumn("landed", F.struct(*corrected))
    for registry, name, also in registries:
        known = broadcast_checked(spellings(raw, registry, name, also))
        rows = rows.join(known, name, "left").withColumns({
            c: F.when(F.col("entry").isNotNull(), F.col("entry")[c]).otherwise(F.col(c)) for c in (name, *also)}).drop("entry")
    rows = rows.withColumn("cep", F.regexp_replace("cep", "^([0-9]{5})([0-9]{3})$", "$1-$2"))
    changes = sum(((~F.col(c).eqNullSafe(F.col("landed")[c])).cast("int") for c in corrected), F.lit(0))
    return rows.select(*raw.columns, changes.alias("corrigidas"))
