"""A small synthetic dataset in which nearly every row is an edge case.

It includes nulls in nullable fields, duplicate rows, ties, inconsistent case and whitespace, deliberately
malformed files and scripts, and skewed theme, card and product keys. Values come from small pools so that
join keys often match across tables.
"""

import json
import random
from pathlib import Path

from tests.support import VARIANT_ROWS, VARIANTS, append_parquet_file, day

SET_IDS = ["a1", "A1", "b2", "c3", "d4", "e5", "", "x.png y", "É6"]
SET_NAMES = ["Dunes", "dunes", "Écho", "mcDONALD Mix", "Trainer Kit", "Zed", ""]
SERIES = ["Lantern", "lantern", "Vellum", "*", ""]
DATES = [
    "2001/02/03",
    "2001/02/03",
    "1999/12/31",
    "2023/02/30",
    "2001/2/3",
    "2001/02/03\n",
    "TBA",
    "🌙🌙",
    "",
]
NUMBERS = [
    "1",
    "1",
    "1",
    "2",
    "3",
    "4",
    "007",
    "7",
    "7a",
    "7A",
    "50a",
    "H1",
    "h1",
    "SG04",
    "X",
    "/12",
    "000",
    "0",
    "",
    " 7",
    "7\n",
    "A-1",
    "007ab",
    "12345678901",
    "2147483647",
    "1000000",
]
NAMES = [
    "Zibbet",
    "Zibbet",
    "zibbet",
    "Zibbet zx",
    " Zibbet",
    "Zibbét",
    "Zibet",
    "Oaken Staff",
    'Owl "the Bold"',
    "Owl\\Mirror",
    "Owl\u00a0δ",
    "Owl\tこだま",
    "Two\r\nLines",
    "🌙 Moth",
    "a.%_(",
    "Moth (A)",
    "O",
    "Ox",
    "",
]
RARITIES = ["Common", "Rare Holo", "rare HOLO", "Promo", "*", ""]
KEYS = [
    "normal",
    "normal",
    "holofoil",
    "reverseHolofoil",
    "1stEdition",
    "NORMAL",
    "stampedPromo",
    "glass",
    "GLASS",
    "",
]
ARTISTS = [
    "Mo Tarn",
    "Mo Tarn",
    "mo tarn ",
    "Mo Tarn / Ida Vô",
    "Ida Vô",
    "Ida Vô",
    "Ida Vo",
    "Mo Tarnn",
    "Mo Tran",
    "/",
    "Mo Tarn/MO TARN",
    "\u00a0Ida Vô",
    "Q",
    "🌙",
    "",
]
PRODUCT_SUFFIXES = [
    "",
    "",
    "",
    " (Reverse Foil)",
    " [Staff]",
    " - 007/020",
    " - 7 (Cosmos) [x]",
    " (Theme Deck)",
    "s",
    " ((a) b)",
    " (a]",
    "  -\u00a012 ",
    " - X",
    " ()",
    " (Stamped)",
]
RAW_NUMBERS = [
    "001/020",
    "1",
    "1/20",
    "02/020",
    "003/020",
    "4",
    "7",
    "007/020",
    "07A/20",
    "\u00a0007/020\t",
    "7 / 20",
    "h1/H9",
    "SG04/70",
    "/12/80",
    "//5",
    "000",
    "No. 7",
    "007ab",
    "X",
    "",
]
VENDOR_SETS = [
    "Dunes",
    "DUNES",
    "Dunes: Gallery",
    "Écho",
    "Zed",
    " Zed",
    "Oddments",
    "Twice",
    "",
]
THEMES = ["hot", "hot", "hot", "t1", "t2", "T2", "t3", "t4", "é +%/=x", "no_settings"]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.chance(null_rate) else value

    def any(self, pool):
        return self.maybe(self.pick(pool))

    def several(self, factory, max_items: int):
        return self.maybe(
            [
                self.maybe(factory(), 0.05)
                for _ in range(self.random.randint(0, max_items))
            ]
        )

    def moment(self):
        return day(
            self.pick([0, 7, 14, 100, 200, 300, 516, 520])
            + self.pick([0, 0, 0, 1, 0.5, 1.5 / 86400])
        )

    def repeating(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def keyed(self, values) -> list[tuple]:
        return [
            (key, self.any(values))
            for key in dict.fromkeys(
                self.random.choices(KEYS, k=self.random.randint(0, 3))
            )
        ]

    def card(self) -> dict:
        is_hot_key = self.chance(0.2)
        card_set = {
            "name": self.any(SET_NAMES),
            "series": self.any(SERIES),
            "release_date": self.any(DATES),
        }
        return {
            "number": "1" if is_hot_key else self.pick(NUMBERS),
            "name": self.pick(NAMES),
            "rarity": self.any(RARITIES),
            "card_set": {"id": "a1" if is_hot_key else self.any(SET_IDS), **card_set},
            "market": self.maybe({"prices": self.maybe(self.keyed(["{}", "1"]))}),
        }

    def listed_card(self) -> dict:
        variants = self.several(lambda: self.pick(KEYS), 3)
        return {
            "num": self.any(NUMBERS),
            "name": self.any(NAMES),
            "rarity": self.any(RARITIES),
            "variants": variants,
        }

    def dump_cards(self) -> list[dict]:
        rows = [{"theme_id": self.pick(THEMES), **self.card()} for _ in range(400)]
        shared_cards = [self.card() for _ in range(12)]
        for index in range(30):
            cards = (
                shared_cards[:9]
                if index < 5
                else self.random.sample(shared_cards, self.pick([1, 2, 3, 8, 10, 11]))
            )
            rows += [{"theme_id": f"near{index}", **card} for card in cards]
        return [{**row, "src_pos": 3 * position} for position, row in enumerate(rows)]

    def dump_body(self) -> str:
        def make_json_card() -> dict:
            card = self.card()
            card_set = card.pop("card_set")
            market = card.pop("market")
            card_set["releaseDate"] = card_set.pop("release_date")
            prices = (
                market
                and market["prices"]
                and {
                    key: self.any([{"low": 1}, [1], 2, "x"])
                    for key, _ in market["prices"]
                }
            )
            fields = {
                **card,
                "set": self.maybe(card_set),
                "market": market and {"prices": prices or None},
                "extra": [{}],
            }
            return {key: value for key, value in fields.items() if self.chance(0.95)}

        payload = {
            "data": self.several(make_json_card, self.pick([0, 25, 25])),
            "page": 1,
        }
        body = json.dumps(
            payload, ensure_ascii=self.chance(0.5), indent=self.pick([None, 1])
        )
        malformed = [
            body[:-1],
            body[: len(body) // 2],
            body + "}",
            body + body,
            f"[{body}]",
            "",
            "<html>",
        ]
        malformed += [
            '{"error": 1}',
            "{'data': []}",
            '{"data": {}}',
            '{"data": ""}',
            "null",
            f"{body},{body}",
        ]
        return (
            self.pick(malformed)
            if self.chance(0.3)
            else self.pick(["", "", "\ufeff", " \n"]) + body
        )

    def dump_files(self) -> list[dict]:
        themes = THEMES + [f"once{index}" for index in range(6)]
        return self.repeating(
            [
                {
                    "file_id": n,
                    "theme_id": self.pick(themes),
                    "fetched_at": self.moment(),
                    "body": self.dump_body(),
                }
                for n in range(50)
            ]
        )

    def catalog_cards(self) -> list[dict]:
        rows = [
            {
                "card_id": self.pick(
                    ["hot", f"c{self.random.randrange(150)}", f"C{index}"]
                ),
                **self.card(),
            }
            | {
                "artist": self.any(ARTISTS),
                "evolves_from": self.maybe(self.pick([*NAMES, "Egg "]), 0.9),
            }
            for index in range(300)
        ]
        for index in range(40):
            card = self.card() | {
                "card_id": f"line{index}",
                "number": str(index % 4 + 1),
                "name": f"Stage{index % 32}",
            }
            card["card_set"]["id"] = f"small{index // 4}"
            rows.append(
                card
                | {
                    "evolves_from": f"stage{index + 1 if index < 32 else self.random.randrange(40)}"
                }
            )
        return self.repeating(
            [
                {**row, "record_id": n, "fetched_at": self.moment()}
                for n, row in enumerate(rows)
            ]
        )

    def themes(self) -> list[dict]:
        def make_rule() -> dict:
            kind = self.pick(
                [
                    "name",
                    "name",
                    "artist",
                    "set",
                    "card",
                    "card",
                    "Name",
                    "colour",
                    None,
                ]
            )
            values = {"artist": ARTISTS, "set": SET_IDS, "card": SET_IDS}.get(
                kind, [*NAMES, "BB", "o", "δ", "🌙", "%"]
            )
            return {
                "kind": kind,
                "value": self.any(values),
                "number": self.any(NUMBERS[:8]),
            }

        def make_manual_set() -> dict:
            return {
                **self.card()["card_set"],
                "cards": self.several(self.listed_card, 4),
            }

        def make_erratum() -> dict:
            return {
                field: self.any(NAMES) for field in ("set_name", "num", "name", "note")
            }

        return [
            {
                "theme_id": theme_id,
                **{
                    field: self.any(NAMES)
                    for field in ("title", "subtitle", "description")
                },
                "footnotes": self.several(lambda: self.pick(NAMES), 3),
                "rules": self.several(make_rule, 6),
                "manual_sets": self.several(make_manual_set, 3),
                "errata": self.several(make_erratum, 2),
            }
            for theme_id in sorted(
                {*THEMES, "no_cards", "once0", "once1", "once2"} - {"no_settings"}
            )
        ]

    def variant_patches(self) -> list[dict]:
        return [
            {
                "patch_id": patch_id,
                "set_id": self.pick(SET_IDS[:7]),
                "number": self.pick(NUMBERS + ["01", "0007a"]),
                "add_keys": self.several(lambda: self.pick(KEYS), 3),
                "remove_keys": self.several(lambda: self.pick(KEYS), 1),
                "sources": self.maybe(self.keyed(NAMES)),
                "edited_at": self.moment(),
            }
            for patch_id in self.random.sample(range(500), 70)
        ]

    def symbol(self):
        return self.any(
            [f"../symbols/{set_id}.png" for set_id in SET_IDS]
            + ["icons/a1.png", "../symbols/a1.png\n"]
        )

    def checklist_sets(self) -> list[dict]:
        def make_variant_column() -> dict:
            key = self.pick(KEYS)
            return {
                "key": self.maybe(key, 0.05),
                "label": self.maybe(VARIANTS.get(key, "Odd"), 0.05),
            }

        return [
            {
                "theme_id": self.pick(
                    THEMES + [f"short{self.random.randrange(25)}"] * 8
                ),
                "set_pos": position * position - 50,
                "set_name": self.any(SET_NAMES),
                "series": self.any(SERIES),
                "release_date": self.any(DATES),
                "symbol": self.symbol(),
                "variants": self.several(make_variant_column, 3),
                "cards": self.several(self.listed_card, self.pick([1, 1, 8, 20])),
                "notes": self.several(lambda: self.pick(NAMES), 2),
            }
            for position in range(200)
        ]

    def script_lines(self, num_sets: int) -> list[str]:
        def quote(text: str) -> str:
            return json.dumps(text, ensure_ascii=self.chance(0.2)).replace(
                "\\t", self.pick(["\t", "\\t"])
            )

        def make_card() -> str:
            variants = self.pick([",", ", "]).join(
                quote(key) for key, _ in self.keyed([""])
            )
            fields = (quote(self.pick(pool)) for pool in (NUMBERS, NAMES, RARITIES))
            line = "{{ num: {}, name: {}, rarity: {}, variants: [{}] }},".format(
                *fields, variants
            )
            mutated = [
                f"// {line}",
                line[:-12],
                line.replace("num:", "NUM:"),
                line.replace(": ", ":\u00a0"),
                line[:-1],
            ]
            return self.pick(["      ", "\t"]) + (
                self.pick(mutated) if self.chance(0.25) else line
            )

        lines = [
            "// made up",
            "window.CHECKLIST = {",
            f"  title: {quote(self.pick(NAMES))},",
            "  totalCards: 8,",
            make_card(),
        ]
        lines += ["  footnotes: [", '    "{"', "  ],", "  sets: ["]
        for _ in range(num_sets):
            fields = {
                "name": self.pick(SET_NAMES),
                "series": self.pick(SERIES),
                "releaseDate": self.pick(DATES),
            }
            lines += [
                "  {",
                *(f"    {key}: {quote(value)}," for key, value in fields.items()),
            ]
            lines += [f"    symbol: {quote(self.symbol() or '')},", "    variants: ["]
            lines += [
                '      { key: "normal", label: "Regular" }',
                "    ],",
                "    cards: [",
                "",
            ]
            lines += [make_card() for _ in range(self.random.randint(0, 6))]
            lines += [
                "    ],",
                "    notes: [",
                f"      {quote(self.pick(NAMES))}",
                "    ]",
                "  },",
            ]
        lines += [
            make_card(),
            "  ],",
            "  errata: [",
            '    { setName: "S", num: "1", name: "N", note: "x" }',
            "  ]",
        ]
        ending = self.pick(
            [
                ["};"],
                ["};"],
                [" } ; ", "", "  // end"],
                ["};", "junk"],
                ['  title: "cut'],
            ]
        )
        return [line for line in lines if self.chance(0.95)] + (
            ["};"] if num_sets > 20 else ending
        )

    def checklist_lines(self) -> list[dict]:
        set_counts = {theme_id: self.random.randint(0, 6) for theme_id in THEMES} | {
            "hot": 25
        }
        rows = [
            {"theme_id": theme_id, "line_no": index**4, "line": line}
            for theme_id, num_sets in set_counts.items()
            for index, line in enumerate(self.script_lines(num_sets))
        ]
        return [*rows, {"theme_id": "blank", "line_no": 1, "line": ""}]

    def vendor_products(self) -> list[dict]:
        rows = [
            (
                self.any(VENDOR_SETS),
                self.maybe(self.pick(NAMES) + self.pick(PRODUCT_SUFFIXES), 0.03),
                self.any(RAW_NUMBERS),
            )
            for _ in range(400)
        ]
        rows += [
            (
                f"Small {self.random.randrange(3)}",
                f"stage{n % 32} (x)",
                f"0{n % 4 + 1}/4",
            )
            for n in range(40)
        ]
        columns = ("set_name", "product_name", "number_raw", "pulled_at")
        return self.repeating(
            [dict(zip(columns, (*row, self.moment()))) for row in rows]
        )

    def set_aliases(self) -> list[dict]:
        pairs = [
            ("dunes", "A1"),
            ("Dunes", "a1"),
            ("Dunes: Gallery", "a1"),
            ("ÉCHO", "é6"),
            ("Zed", "b2"),
            ("Zed", ""),
            ("Twice", "d4"),
            ("twice", "C3"),
            ("Oddments", None),
            ("Lost", "z9"),
            ("", self.pick(["e5", None])),
        ]
        return self.repeating(
            [{"vendor_set_name": name, "set_id": set_id} for name, set_id in pairs]
        )

    def set_codes(self) -> list[dict]:
        pairs = [
            ("A1", "PX"),
            ("a1", "px"),
            ("b2", "PX"),
            ("c3", "ZZ"),
            ("c3", "PX"),
            ("d4", ""),
            ("e5", None),
            ("z9", "Z"),
        ]
        return self.repeating(
            [{"set_id": set_id, "set_code": code} for set_id, code in pairs]
        )

    def box_marks(self) -> list[dict]:
        return self.repeating(
            [
                {
                    "mark_id": mark_id,
                    "marked_at": self.moment(),
                    "collector_id": self.pick([1, 1, 2, 3, self.random.randrange(12)]),
                    "theme_id": self.pick(THEMES + ["unknown", "short1"]),
                    "set_id": self.pick(SET_IDS[:7]),
                    "number": self.pick(NUMBERS[:10]),
                    "variant_key": self.pick(KEYS[:6]),
                    "ticked": self.chance(0.7),
                }
                for mark_id in range(600)
            ]
        )

    def variant_dim(self) -> list[dict]:
        return self.random.sample(VARIANT_ROWS, len(VARIANT_ROWS))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    gen = _EdgeCaseGenerator(seed)
    table_factories = (
        gen.dump_cards,
        gen.dump_files,
        gen.catalog_cards,
        gen.themes,
        gen.variant_dim,
        gen.variant_patches,
        gen.checklist_sets,
        gen.checklist_lines,
        gen.vendor_products,
        gen.set_aliases,
        gen.set_codes,
        gen.box_marks,
    )
    return {factory.__name__: factory() for factory in table_factories}


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write each table as two Parquet files so that tests cannot rely on row order."""
    for name, rows in generate_edge_case_tables(seed).items():
        append_parquet_file(data_dir, name, rows[1::2])
        append_parquet_file(data_dir, name, rows[::2])
