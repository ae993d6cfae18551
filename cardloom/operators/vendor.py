"""Reconcile the vendor's product list with the catalog and suggest fixes for the rule tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.products import (
    SPECIAL_MARKERS,
    base_name,
    extract_card_number,
    contains_any,
    extract_name_tags,
)
from cardloom.functions.text import first_word, folded, integer_divide, trim_white_space
from cardloom.functions.vocabulary import Vocabulary
from cardloom.operators.cards import CARD_KEY
from cardloom.operators.catalog import RECORD_ORDER, get_latest_records
from cardloom.operators.joins import (
    count_shared_items,
    get_skew_threshold,
    edit_distance_join,
    skew_safe_join,
)
from cardloom.operators.matching import (
    MATCH_KEY,
    PRODUCT_COLUMNS,
    ProductSearch,
    deduplicate_set_aliases,
    key_by_number,
    normalize_vendor_products,
    find_unmatched_cards,
)
from cardloom.operators.orders import deduplicate_set_codes
from cardloom.operators.scans import (
    Groups,
    first_row_per_group,
    row_number,
    top_n_per_group,
)
from cardloom.operators.set_tiles import (
    Sets,
    make_top_k_selector,
    compute_tiled_overlaps,
)
from cardloom.operators.variants import derive_corrected_variants
from cardloom.workspace import checkpointed, staged

# Maps keywords in a product name to the print variant they indicate.
VARIANT_HINTS = {
    "Reverse": "reverseHolofoil",
    "Cosmos": "cosmosHolofoil",
    "Theme Deck": "nonHoloDeck",
    "Deck Exclusive": "nonHoloDeck",
    "Stamp": "stampedPromo",
    "Staff": "stampedPromo",
    "Prerelease": "stampedPromo",
}

_MATCH_TOKEN_KEY = ["number_key", "word"]
_MICROS_PER_HOUR = 3_600_000_000


def build_product_lookup(vendor_products: DataFrame) -> DataFrame:
    """Deduplicate raw pulls to one row per product, with its row count and first and last pull timestamps."""
    return (
        normalize_vendor_products(vendor_products)
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.min("pulled_at").alias("first_pulled"),
            F.max("pulled_at").alias("last_pulled"),
        )
    )


def parse_product_names(vendor_products: DataFrame) -> DataFrame:
    """Parse each distinct product name into card name, embedded number and print tags."""
    return (
        vendor_products.select("product_name")
        .dropna()
        .distinct()
        .select(
            "product_name",
            base_name("product_name").alias("base_name"),
            extract_card_number("product_name").alias("number_text"),
            F.array_join(extract_name_tags("product_name"), "|").alias("tags"),
            contains_any("product_name", SPECIAL_MARKERS).alias("special"),
        )
    )


def vendor_coverage(records: DataFrame, offers: DataFrame) -> DataFrame:
    """Count each set's card numbers found in the catalog only, the vendor's resolved rows only, or both."""
    cards = key_by_number(
        get_latest_records(_with_set_key(records), "set_key", "number"), "number"
    )
    keys_with_source = cards.select(*MATCH_KEY, F.lit(True).alias("catalog")).union(
        offers.select(*MATCH_KEY, F.lit(False))
    )
    presence_flags = (
        keys_with_source.groupBy(*MATCH_KEY)
        .agg(
            F.bool_or("catalog").alias("in_catalog"),
            (~F.bool_and("catalog")).alias("on_sale"),
        )
        .filter("number_key != ''")
    )
    in_catalog = F.col("in_catalog")
    on_sale = F.col("on_sale")
    matched_count = F.count_if(in_catalog & on_sale)
    return presence_flags.groupBy("set_key").agg(
        matched_count.alias("in_both"),
        F.count_if(~on_sale).alias("catalog_only"),
        F.count_if(~in_catalog).alias("vendor_only"),
        F.try_divide(matched_count, F.count_if(in_catalog)).alias("coverage"),
    )


def compute_listing_delays(
    records: DataFrame, offers: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate quantiles, per series, of the hours between a card's first record and its first offer.

    The rank error of each quantile is at most ``1 / accuracy``.
    """
    flat_records = _with_set_key(records).select(
        "card_id", *RECORD_ORDER, "set_key", "number", "card_set.series"
    )
    cards = key_by_number(
        first_row_per_group(flat_records, ["card_id"], RECORD_ORDER), "number"
    ).fillna({"series": ""})
    first_offers = offers.groupBy(*MATCH_KEY).agg(F.min("pulled_at").alias("pulled_at"))
    delay_hours = (
        F.unix_micros("pulled_at") - F.unix_micros("fetched_at")
    ) / _MICROS_PER_HOUR
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    return (
        skew_safe_join(cards, first_offers, MATCH_KEY, "inner")
        .groupBy("series")
        .agg(
            F.count("*").alias("cards"),
            F.percentile_approx(delay_hours, list(quantiles.values()), accuracy).alias(
                "hours"
            ),
        )
        .select(
            "series",
            "cards",
            *(
                F.get("hours", index).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def shared_code_clashes(products: DataFrame, set_codes: DataFrame) -> DataFrame:
    """Find ambiguous pairs of order code and card number that match cards in more than one set."""
    coded_products = checkpointed(
        skew_safe_join(
            products.filter("number_key != ''"),
            deduplicate_set_codes(set_codes),
            ["set_key"],
            "inner",
        ).select(
            "set_code", "number_key", "set_key", F.lower("product_name").alias("name")
        )
    )
    order_line_key = ["set_code", "number_key"]
    set_counts = coded_products.groupBy(*order_line_key).agg(
        F.count_distinct("set_key").alias("set_count"), F.count("*").alias("products")
    )
    name_collision_counts = (
        coded_products.groupBy(*order_line_key, "name")
        .agg((F.min("set_key") != F.max("set_key")).alias("in_several_sets"))
        .groupBy(*order_line_key)
        .agg(F.count_if("in_several_sets").alias("clashing_names"))
    )
    return set_counts.filter("set_count > 1").join(
        name_collision_counts, order_line_key
    )


def vendor_number_styles(products: DataFrame) -> DataFrame:
    """Return the vendor's most common zero padding (``pad_width``) and ``suffix`` for numeric card numbers per set."""
    number = F.col("number")
    digits = F.substring_index(number, "/", 1)
    style_counts = checkpointed(
        products.withColumn("number", trim_white_space("number_raw"))
        .filter(number.rlike(r"^[0-9]+(/[0-9]+)?\z"))
        .groupBy(
            "set_key",
            F.when(digits.rlike("^0+[1-9]"), F.length(digits).cast("long")).alias(
                "pad_width"
            ),
            F.substr(number, F.length(digits) + 1).alias("suffix"),
        )
        .agg(F.count("*").alias("products"))
    )

    def get_mode_per_set(col_name: str) -> DataFrame:
        counts = style_counts.groupBy("set_key", col_name).agg(
            F.sum("products").alias("products")
        )
        sort_key = F.struct(F.isnull(col_name), -F.col("products"), col_name)
        return counts.groupBy("set_key").agg(
            F.sum("products").alias("products"),
            F.min_by(col_name, sort_key).alias(col_name),
        )

    return (
        get_mode_per_set("pad_width")
        .fillna({"pad_width": 1})
        .join(get_mode_per_set("suffix").drop("products"), "set_key")
    )


def suggest_set_aliases(
    records: DataFrame, vendor_products: DataFrame, set_aliases: DataFrame
) -> DataFrame:
    """Return each vendor set that has no alias, with its best-matching catalog set, if any.

    A match token is a card number plus the first word of a name. A catalog set qualifies if the vendor set
    contains at least two, and at least half, of its tokens. A set that requires ``n`` matches must match a token
    outside its ``n - 1`` most frequent, so those tokens, which would pair most sets, are excluded from the join.
    Where even the rarer tokens are skewed, their sets are compared in tiles instead of pairwise.
    """
    unmapped_products = checkpointed(
        skew_safe_join(
            normalize_vendor_products(vendor_products),
            deduplicate_set_aliases(set_aliases),
            ["vendor_set"],
            "left_anti",
        )
        .filter("vendor_set != ''")
        .select("vendor_set", *PRODUCT_COLUMNS)
        .distinct()
    )
    vendor_tokens = checkpointed(
        _extract_match_tokens(
            unmapped_products, "vendor_set", "number_raw", "product_name"
        )
    )
    token_frequencies = vendor_tokens.groupBy(*_MATCH_TOKEN_KEY).agg(
        F.count("*").alias("vendor_sets")
    )
    catalog_tokens = checkpointed(
        skew_safe_join(
            _extract_match_tokens(_with_set_key(records), "set_key", "number", "name"),
            token_frequencies,
            _MATCH_TOKEN_KEY,
        )
    )

    eligible_sets = (
        catalog_tokens.groupBy("set_key")
        .agg(
            F.greatest(integer_divide(F.count("*") + 1, 2), F.lit(2)).alias("needed"),
            F.count("vendor_sets").alias("on_sale"),
        )
        .filter("on_sale >= needed")
    )
    matched_tokens = skew_safe_join(
        catalog_tokens.dropna(subset="vendor_sets"), eligible_sets, ["set_key"], "inner"
    )
    ranked_tokens = Groups.of(catalog_tokens, "set_key").scan(
        matched_tokens,
        [-F.col("vendor_sets"), *_MATCH_TOKEN_KEY],
        commonness=row_number(),
    )
    probes = staged(ranked_tokens.filter("commonness >= needed"))
    qualified_pairs = _find_candidate_sets(
        probes, catalog_tokens.select("set_key", *_MATCH_TOKEN_KEY), vendor_tokens
    )
    best_matches = first_row_per_group(
        qualified_pairs, ["vendor_set"], [-F.col("shared"), "set_key"]
    )
    return (
        unmapped_products.groupBy("vendor_set")
        .agg(F.count("*").alias("products"))
        .join(best_matches, "vendor_set", "left")
        .select(
            "vendor_set", "products", "set_key", F.col("shared").alias("shared_clues")
        )
    )


def _find_candidate_sets(
    probes: DataFrame, catalog_tokens: DataFrame, vendor_tokens: DataFrame
) -> DataFrame:
    """Return ``vendor_set`` and ``set_key`` pairs with enough ``shared`` tokens, including each vendor set's best match."""
    token_counts = probes.groupBy(*_MATCH_TOKEN_KEY).agg(
        (F.count("*") + F.max("vendor_sets")).alias("holders")
    )
    skewed_tokens = staged(
        token_counts.filter(F.col("holders") > get_skew_threshold(probes.sparkSession))
    )
    candidate_pairs = (
        skew_safe_join(probes, skewed_tokens, _MATCH_TOKEN_KEY, "left_anti")
        .join(vendor_tokens, _MATCH_TOKEN_KEY)
        .select("vendor_set", "set_key", "needed")
    )
    overlap_counts = count_shared_items(
        candidate_pairs.distinct(), catalog_tokens, vendor_tokens, _MATCH_TOKEN_KEY
    )
    qualified_pairs = overlap_counts.filter("shared >= needed").drop("needed")
    if skewed_tokens.isEmpty():
        return qualified_pairs
    token = F.to_json(F.array(*_MATCH_TOKEN_KEY))
    vendor_sets = Sets.of(
        vendor_tokens.select("vendor_set", token),
        skew_safe_join(
            vendor_tokens, skewed_tokens, _MATCH_TOKEN_KEY, "left_semi"
        ).select("vendor_set", token, F.lit(0)),
    )
    catalog_sets = Sets.of(
        catalog_tokens.select("set_key", token),
        skew_safe_join(probes, skewed_tokens, _MATCH_TOKEN_KEY, "left_semi").select(
            "set_key", token, "needed"
        ),
    )
    return qualified_pairs.union(
        compute_tiled_overlaps(vendor_sets, catalog_sets, make_top_k_selector(1))
    )


def suggest_products(
    cards: DataFrame, products: DataFrame, max_edits: int = 2, max_suggestions: int = 3
) -> DataFrame:
    """Suggest products from the same set, by name edit distance, for projected cards with no match on number."""
    candidates = checkpointed(
        products.select(
            *MATCH_KEY,
            "product_name",
            "number_raw",
            F.lower(base_name("product_name")).alias("base"),
        )
    )
    card_cols = ["set_key", "number", "name"]
    unmatched_cards = checkpointed(
        find_unmatched_cards(
            cards.select(*card_cols).distinct(), candidates
        ).withColumn("text", F.lower("name"))
    )
    fuzzy_matches = edit_distance_join(
        unmatched_cards, "text", candidates, "base", ["set_key"], max_edits
    )

    # Within a set, ranking depends only on the card's name and needs only the top few products per base name.
    tie_breakers = [F.length("product_name"), "product_name", "number_raw"]
    top_candidates = top_n_per_group(
        candidates.drop("number_key").distinct(),
        ["set_key", "base"],
        tie_breakers,
        max_suggestions,
        "rank",
    )
    ranked_suggestions = top_n_per_group(
        skew_safe_join(fuzzy_matches, top_candidates, ["set_key", "base"], "inner"),
        ["set_key", "text"],
        ["distance", *tie_breakers],
        max_suggestions,
        "suggestion_no",
    )
    return skew_safe_join(
        unmatched_cards, ranked_suggestions, ["set_key", "text"], "inner"
    ).select(*card_cols, "suggestion_no", "product_name", "number_raw", "distance")


def suggest_patches(
    cards: DataFrame, products: DataFrame, patches: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Find variants that the vendor sells as special prints but projected cards still lack after applying ``patches``.

    A keyword is ignored if it is part of the card's own name, as in "Oaken Staff".
    """
    markers = [marker.lower() for marker in VARIANT_HINTS]
    hints = F.arrays_zip(F.lit(markers), F.lit(list(VARIANT_HINTS.values())))
    special_products = products.select(
        "*", F.inline(hints).alias("marker", "variant_key")
    )
    special_products = special_products.filter(
        F.contains(F.lower("product_name"), "marker")
    )
    product_search = ProductSearch.over(
        special_products,
        F.struct("product_name"),
        [*MATCH_KEY, "marker", "variant_key"],
    )

    offered_variants = staged(product_search.products.drop("choice").distinct())
    candidate_cards = derive_corrected_variants(
        skew_safe_join(
            key_by_number(cards, "number"), offered_variants, MATCH_KEY, "left_semi"
        ),
        patches,
        vocabulary,
    )
    candidate_cards = checkpointed(
        candidate_cards.select(
            "theme_id", *CARD_KEY, "number_key", "name", "variants"
        ).distinct()
    )
    candidate_variants = skew_safe_join(
        candidate_cards, offered_variants, MATCH_KEY, "inner"
    )
    missing_variants = candidate_variants.filter(
        ~F.contains(F.lower("name"), "marker")
        & ~F.array_contains("variants", F.col("variant_key"))
    )
    return (
        product_search.search(missing_variants)
        .dropna(subset="best_named")
        .groupBy(*CARD_KEY, "variant_key")
        .agg(
            F.min("best_named.product_name").alias("evidence"),
            F.count_distinct("theme_id").alias("theme_count"),
        )
    )


def _with_set_key(records: DataFrame) -> DataFrame:
    return records.withColumn("set_key", folded("card_set.id"))


def _extract_match_tokens(
    df: DataFrame, set_col: str, number_col: str, name_col: str
) -> DataFrame:
    tokens = key_by_number(df, number_col).select(
        set_col, "number_key", first_word(name_col).alias("word")
    )
    return tokens.distinct().filter("number_key != '' AND word != ''")
