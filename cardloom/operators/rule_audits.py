"""Data quality checks for manually maintained data: rule tables, patches, manual cards and edited checklists."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import (
    ColumnOrName,
    entries,
    folded,
    matching_condition_names,
    or_empty,
    null_if_empty,
    zero_if_null,
    texts,
)
from cardloom.functions.vocabulary import Vocabulary
from cardloom.operators.cards import CARD_KEY, project_cards
from cardloom.operators.catalog import RECORD_ORDER, get_latest_records
from cardloom.operators.checklists import manual_sets, explode_cards
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import (
    Groups,
    first_row_per_group,
    last_row_per_group,
    lag_value,
)
from cardloom.operators.selection import RULE_KINDS
from cardloom.operators.variants import (
    derive_corrected_variants,
    detect_variants,
    with_patch_card_key,
)
from cardloom.workspace import checkpointed


def validate_rule_tables(
    set_aliases: DataFrame,
    set_codes: DataFrame,
    patches: DataFrame,
    themes: DataFrame,
    records: DataFrame,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Return one row per rule table, key and problem. Set ids are validated against the catalog feed, ``records``."""

    def project_rules(
        df: DataFrame, table_name: str, key: ColumnOrName, **extra_cols: Column
    ) -> DataFrame:
        columns = [column.alias(name) for name, column in extra_cols.items()]
        return df.select(
            F.lit(table_name).alias("rule_table"),
            F.lower(key).alias("rule_key"),
            *columns
        )

    def is_invalid_rule(rule: Column) -> Column:
        return (or_empty(rule["value"]) == "") | ~or_empty(rule["kind"]).isin(
            *RULE_KINDS
        )

    set_key = folded("set_id")
    referenced_variants = F.concat(
        entries("add_keys"), entries("remove_keys"), entries(F.map_keys("sources"))
    )
    has_unknown_variant = F.exists(
        referenced_variants, lambda key: ~vocabulary.knows(key)
    )
    patch_key = F.concat_ws("|", "set_id", "number")
    all_rules = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            project_rules(
                set_aliases,
                "set_aliases",
                "vendor_set_name",
                set_key=set_key,
                target=set_key,
            ),
            project_rules(
                set_codes,
                "set_codes",
                "set_id",
                set_key=set_key,
                target=folded("set_code"),
            ),
            project_rules(
                patches,
                "variant_patches",
                patch_key,
                set_key=set_key,
                unknown_variant=has_unknown_variant,
            ),
            project_rules(
                themes,
                "themes",
                "theme_id",
                bad_rule=F.exists("rules", is_invalid_rule),
            ),
        ],
    )
    known_sets = (
        records.select(folded("card_set.id").alias("set_key"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    problems = matching_condition_names(
        duplicate=F.count("*") > 1,
        conflict=F.min(null_if_empty("target")) != F.max("target"),
        blank=F.min("target") == "",
        unknown_set=F.bool_or((F.col("set_key") != "") & F.isnull("known")),
        unknown_variant=F.bool_or("unknown_variant"),
        bad_rule=F.bool_or("bad_rule"),
    )
    return (
        skew_safe_join(all_rules, known_sets, ["set_key"])
        .groupBy("rule_table", "rule_key")
        .agg(problems.alias("problems"), F.count("*").alias("row_count"))
        .select(
            "rule_table",
            "rule_key",
            F.explode("problems").alias("problem"),
            "row_count",
        )
    )


def patch_audit(
    patches: DataFrame, cards: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Report whether each patch changes the projected ``cards``, has no effect, or matches no card."""
    unpadded_key = ["set_key", "unpadded"]
    unpadded_number = F.ltrim("number_text", F.lit("0"))
    patches = with_patch_card_key(patches).withColumn("unpadded", unpadded_number)
    candidate_cards = skew_safe_join(
        cards.withColumn("unpadded", unpadded_number),
        patches.select(*unpadded_key).distinct(),
        unpadded_key,
        "left_semi",
    )
    candidate_cards = checkpointed(
        detect_variants(candidate_cards, vocabulary).select(
            *CARD_KEY, "unpadded", "theme_id", "variants"
        )
    )

    # A patch has the same effect on all rows of a card with the same variants, so pre-aggregate them before the join.
    variant_combinations = candidate_cards.groupBy(
        *CARD_KEY, F.transform("variants", folded).alias("held")
    ).count()
    current_variants = F.col("held")
    added, removed = (
        F.transform(entries(col_name), folded)
        for col_name in ("add_keys", "remove_keys")
    )
    is_changed = (
        F.array_except(F.array_union(current_variants, added), removed)
        != current_variants
    )
    patch_effects = (
        skew_safe_join(patches, variant_combinations, CARD_KEY)
        .groupBy("patch_id", *CARD_KEY, "unpadded")
        .agg(
            zero_if_null(F.sum("count")).alias("cards_hit"),
            zero_if_null(F.sum(F.when(is_changed, F.col("count")))).alias(
                "cards_changed"
            ),
        )
    )
    theme_counts = candidate_cards.groupBy(*CARD_KEY).agg(
        F.count_distinct("theme_id").alias("themes_hit")
    )
    unpadded_matches = (
        candidate_cards.select(*unpadded_key)
        .distinct()
        .withColumn("near_miss", F.lit(True))
    )
    status = (
        F.when(F.col("cards_changed") > 0, "effective")
        .when(F.col("cards_hit") > 0, "no_effect")
        .when(F.col("near_miss"), "padding_mismatch")
        .otherwise("orphan")
    )
    return skew_safe_join(
        skew_safe_join(patch_effects, theme_counts, CARD_KEY),
        unpadded_matches,
        unpadded_key,
    ).select(
        "patch_id",
        "cards_hit",
        zero_if_null("themes_hit").alias("themes_hit"),
        "cards_changed",
        status.alias("status"),
    )


def superseded_manual_cards(
    themes: DataFrame, records: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return each manually entered card with its current catalog match, if any, and whether it is in the theme's dump."""
    manual_cards = explode_cards(manual_sets(themes), "card_pos").withColumns(
        {"set_key": F.lower("set_id"), "number_text": F.lower("number")}
    )
    latest_records = get_latest_records(
        project_cards(records), *CARD_KEY, "name"
    ).withColumnRenamed("name", "catalog_name")
    theme_card_key = ["theme_id", *CARD_KEY]
    manual_keys = manual_cards.select(*theme_card_key).distinct()
    keys_in_dump = skew_safe_join(
        cards.select(*theme_card_key), manual_keys, theme_card_key, "left_semi"
    ).distinct()
    enriched_cards = skew_safe_join(
        manual_cards,
        first_row_per_group(latest_records, CARD_KEY, ["card_id"]),
        CARD_KEY,
    )
    return skew_safe_join(
        enriched_cards, keys_in_dump.withColumn("in_dump", F.lit(True)), theme_card_key
    ).select(
        "theme_id",
        F.col("manual_pos").alias("set_pos"),
        "card_pos",
        "set_id",
        "number",
        "card_id",
        (F.lower("name") == F.lower("catalog_name")).alias("same_name"),
        F.isnotnull("in_dump").alias("in_dump"),
    )


def audit_stored_checklists(sets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per stored set and type of problem introduced by manual edits."""

    def is_mislabeled(column: Column) -> Column:
        return ~F.equal_null(
            F.try_element_at(F.map_from_entries(vocabulary.columns), column["key"]),
            column["label"],
        )

    used_variants = F.col("held")
    column_keys = F.col("columns.key")
    row_problems = matching_condition_names(
        no_cards=F.col("card_count") == 0,
        bad_symbol=F.col("set_id") == "",
        repeated_number=F.size(F.array_distinct(texts("cards.num")))
        < F.col("card_count"),
        no_variants=F.exists("variant_lists", lambda variants: F.size(variants) == 0),
        missing_column=F.size(F.array_except(used_variants, column_keys)) > 0,
        unused_column=F.size(F.array_except(column_keys, used_variants)) > 0,
        bad_label=F.exists("columns", is_mislabeled),
    )
    checked_sets = (
        sets.withColumn(
            "variant_lists", F.transform(entries("cards.variants"), entries)
        )
        .withColumn("held", texts(F.array_distinct(F.flatten("variant_lists"))))
        .select("theme_id", "set_pos", "release_date", row_problems.alias("problems"))
    )
    with_previous_date = Groups.of(sets, "theme_id").scan(
        checked_sets, ["set_pos"], date_before=lag_value("release_date")
    )
    problems = F.concat(
        "problems",
        matching_condition_names(
            out_of_order=F.col("release_date") < F.col("date_before")
        ),
    )
    return with_previous_date.select(
        "theme_id", "set_pos", F.explode(problems).alias("problem")
    )


def recover_hand_edits(
    checklist_cards: DataFrame,
    records: DataFrame,
    patches: DataFrame,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Find manual variant edits in the stored ``checklist_cards`` that a rebuild would overwrite.

    Each card is rebuilt from its latest catalog record and the patches. Returns one row per card and differing known
    variant, with the ``action`` a patch would need and how many of the themes listing the card differ.
    """
    latest_records = last_row_per_group(project_cards(records), CARD_KEY, RECORD_ORDER)
    rebuilt_variants = derive_corrected_variants(
        latest_records, patches, vocabulary
    ).select(*CARD_KEY, vocabulary.known_spellings("variants").alias("rebuilt"))
    stored_variants = (
        checklist_cards.filter("set_id != ''")
        .select(
            "theme_id",
            folded("set_id"),
            folded("number"),
            F.explode_outer(vocabulary.known_spellings("variants")),
        )
        .toDF("theme_id", *CARD_KEY, "variant")
        .groupBy(*CARD_KEY, "theme_id")
        .agg(F.collect_set("variant").alias("shown"))
    )
    comparison = checkpointed(
        skew_safe_join(stored_variants, rebuilt_variants, CARD_KEY, "inner")
    )
    action = (
        F.when(F.array_contains("rebuilt", F.col("variant_key")), "remove")
        .otherwise("add")
        .alias("action")
    )
    edits = (
        comparison.withColumn(
            "variant_key",
            F.explode(
                F.concat(
                    F.array_except("shown", "rebuilt"),
                    F.array_except("rebuilt", "shown"),
                )
            ),
        )
        .groupBy(*CARD_KEY, "variant_key", action)
        .agg(
            F.count("*").alias("themes_differing"),
            F.min("theme_id").alias("first_theme"),
        )
    )
    return skew_safe_join(
        edits,
        comparison.groupBy(*CARD_KEY).agg(F.count("*").alias("themes_listing")),
        CARD_KEY,
    )
