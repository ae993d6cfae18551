"""Maintenance jobs that repair checklists and find missing cards between builds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.vocabulary import Vocabulary
from cardloom.operators import documents, repairs
from cardloom.operators.theme_gaps import ThemeGaps
from cardloom.sources.drafts import replacing
from cardloom.sources.folders import qualify_path, get_input_files
from cardloom.sources.sinks import range_partition_and_sort, write_tables
from cardloom.sources.tables import InputError
from cardloom.workspace import staged


def repair_stored_checklists(
    checklist_sets: DataFrame,
    records: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    themes: DataFrame | None = None,
) -> DataFrame:
    """Write repaired checklists to ``<output>/mended/sets``, and return them with their original positions and repairs.

    The sibling ``repairs`` table lists each changed or dropped set and each icon that is still invalid. If ``themes``
    is given, its cover text is used to also write ``covers``, making the directory valid input for the jobs that read
    stored checklists. The input is never modified, so it must not be located in ``<output>/mended``.
    """
    spark = checklist_sets.sparkSession
    sets = documents.normalize_stored_sets(checklist_sets)
    target_dir = qualify_path(spark, f"{output}/mended")
    if (
        not get_input_files(checklist_sets)
        .filter(F.col("path").startswith(f"{target_dir}/"))
        .isEmpty()
    ):
        raise InputError(
            f"the checklists to mend lie in {target_dir}; choose another output folder"
        )

    repaired = staged(repairs.repair_sets(sets, records, vocabulary))
    stored_sets = repairs.to_stored_sets(repaired)
    sort_cols = ["theme_id", "set_pos"]
    tables = {
        "sets": range_partition_and_sort(stored_sets, sort_cols),
        "repairs": range_partition_and_sort(
            repairs.build_repair_report(sets, repaired), sort_cols
        ),
    }
    if themes is not None:
        tables["covers"] = documents.build_theme_covers(
            documents.normalize_stored_sets(stored_sets), themes
        )
    with replacing(spark, output) as staging_dir:
        write_tables(f"{staging_dir}/mended", **tables)
    return repaired


def find_missing_theme_cards(
    dumps: DataFrame, records: DataFrame, themes: DataFrame, output: str
) -> DataFrame:
    """Write the catalog cards missing from each downloaded theme to ``<output>/gaps/cards`` and return them.

    ``<output>/gaps/rules`` holds all selection rules that the themes follow. Pass it to ``export_theme_dumps`` as the
    themes table to generate dumps that include the missing cards.
    """
    gaps = ThemeGaps.of(dumps, records, themes)
    missing_cards = staged(gaps.missing_cards())
    with replacing(dumps.sparkSession, output) as staging_dir:
        write_tables(
            f"{staging_dir}/gaps",
            cards=range_partition_and_sort(missing_cards, ["theme_id", "card_id"]),
            rules=gaps.rule_lists(),
        )
    return missing_cards
