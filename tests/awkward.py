"""Generate small exports from pools of edge-case values, with many nulls, duplicates and ties.

All names, addresses, keys and corrupt files are synthetic test data.
"""

import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from tests.samples import misspell, sheet, build_workbook
from tieout.sources.layouts import LAYOUTS

LONG_NAME = "Amalgamated " + " ".join(f"Partner{i}" for i in range(12))
COMPANIES = [
    *(None, "", "---", "?!", "N/A", "nan", "Nano", "A"),
    *(
        "Acme",
        "ACME",
        " Acme ",
        "Acme, Inc.",
        "Inc Acme",
        "Acme Ltd",
        "Globex Intl",
        "Globex International",
    ),
    *(
        "Café Über",
        "Cafe\u0301 U\u0308ber",
        "𠀝𠁠 Trading",
        "𠀝𠆬 Trading",
        'Say "Hi",\r\nLtd',
        "Back\\slash",
    ),
    *(LONG_NAME, LONG_NAME + "s", misspell(LONG_NAME, 25, random.Random(0))),
    *(f"Corner Shop {i}" for i in range(14)),
    *("CORNER SHOP 1", "Corner-Shop 1"),
]
IDS = [f"Acct{i:011d}XYZ" for i in range(30)]
KEYS = [f"KEY{i}-AAAA" for i in range(30)]
FIRST_NAMES = ["", " ", "Ann", "ann ", "Anne", "Bo", "Élise", "-"]
LAST_NAMES = ["", "Lee", "LEE", "Leeds", "van Dyk"]
EMAILS = [
    *(None, "", "-", "@", "a@", "a@b@Firm1.example ", " USER1@firm1.example"),
    *(f"user{i}@firm{i % 6}.example" for i in range(25)),
    *(f"private{i}@mail.example" for i in range(25)),
]
USER_ROLES = [
    None,
    "",
    "Admin",
    "Owner",
    "Regular User",
    "Regular User",
    "regular user",
    "Regular User ",
]
SETTINGS = [
    None,
    *(
        {"name": name, "value": value}
        for name in (None, "", "Zone", "a")
        for value in (None, "1")
    ),
]
MERGES = [
    *zip(IDS[20:26], [*IDS[21:26], IDS[0]]),
    *((IDS[26], IDS[27]), (IDS[27], IDS[28]), (IDS[28], IDS[27])),
    *(
        (IDS[29], None),
        (IDS[3], IDS[3]),
        (IDS[6], IDS[1]),
        (IDS[6], "gone"),
        (IDS[9], "gone"),
        (IDS[9], "gone"),
    ),
]


class EdgeCaseTableGenerator:
    """Generate a set of random tables, deterministic for a given seed."""

    def __init__(self, seed: int = 5):
        self._draw = random.Random(seed)

    def build(self) -> dict[str, list[dict]]:
        """Return rows by table name. The usage and CRM exports have duplicates, an all-null row and unsorted row ids."""
        rng = self._draw
        usage_names = rng.choices(
            [*COMPANIES, "Corner Shop", "Zzz", "Acme Limited"], k=180
        )
        usage = [self._usage_row(name) for name in COMPANIES + usage_names]
        crm = [self._crm_row(name) for name in COMPANIES + rng.choices(COMPANIES, k=70)]
        for account_id, local_parts in (
            ("Twin1", "xyz"),
            ("Twin2", "xyz"),
            ("Twin3", "xyw"),
        ):
            crm += [
                {
                    "account_id": account_id,
                    "contact_email": f"{local_part}@twin.example",
                }
                for local_part in local_parts
            ]
        usage, crm = [*usage, *usage[:30], {}], [*crm, *crm[:15], {}]
        roles = [
            (rng.choice([None, "", *KEYS[2:]]), rng.choice(USER_ROLES))
            for _ in range(70)
        ]
        roles += [(None, "Admin"), (KEYS[20], "Admin"), (KEYS[20], "Admin")]
        roles = [{"license_key": key, "user_role": role} for key, role in roles]
        changes = [self._change(change_id) for change_id in range(60)]
        return {
            "usage_export": [row | {"row_id": 1000 - i} for i, row in enumerate(usage)],
            "role_export": roles,
            "crm_export": [
                row | {"row_id": 3 * i}
                for i, row in zip(rng.sample(range(len(crm)), len(crm)), crm)
            ],
            "crm_changes": changes + changes[:10],
            "crm_merges": [
                {
                    "old_account_id": old,
                    "new_account_id": new,
                    "merged_at": self._moment(1),
                }
                for old, new in MERGES
            ],
            "match_reviews": [self._review(review_id) for review_id in range(120)],
            "export_workbooks": self._uploads(usage, roles, crm),
        }

    def _usage_row(self, company: str | None) -> dict:
        rng = self._draw
        contact_names = [
            "Lee, Ann",
            *(f"{first} {last}" for first in FIRST_NAMES for last in LAST_NAMES),
        ]
        return {
            "account_id": self._hot(
                None,
                [*IDS[::3], *IDS[20:], IDS[1][:15], f" {IDS[2]} ", IDS[4].lower(), " "],
            ),
            "company_name": company,
            "contact_name": self._hot(None, contact_names),
            "contact_email": rng.choice(EMAILS),
            "license_key": self._hot(KEYS[20], [None, None, "", *KEYS]),
            "status": rng.choice([None, "Active", "active", "Closed"]),
            "recorded_at": self._hot(None, [self._moment(1)]),
            "storage_gb": rng.choice([None, float("nan"), 0.0, 1.5e-7, 12345678.9]),
            "devices": self._list([None, "", " ", "\t\xa0", "web", "Web", ' a,"b" ']),
            "settings": self._list(SETTINGS),
            "agent": rng.choice(
                [None, {"channel": "", "build": None}, {"channel": "beta", "build": 7}]
            ),
        }

    def _crm_row(self, company: str | None) -> dict:
        rng = self._draw
        return {
            "account_id": self._hot(IDS[0], [None, None, "", *IDS[:20]]),
            "company_name": company,
            "billing_country": rng.choice([None, "", "US", "USA"]),
            "brand_id": rng.choice([None, "101", "102"]),
            "products": rng.choice(
                [
                    None,
                    "",
                    "; ",
                    "Sync",
                    "Sync; Backup",
                    "Backup;Sync",
                    " Sync ; Sync; ",
                ]
            ),
            "contact_first_name": rng.choice([None, *FIRST_NAMES]),
            "contact_last_name": rng.choice([None, *LAST_NAMES]),
            "contact_email": rng.choice(EMAILS[:-8]),
            "license_key": self._hot(
                None, [*KEYS[:12], "key13aaaa", f"{KEYS[14]}; {KEYS[15]}", ";"]
            ),
        }

    def _change(self, change_id: int) -> dict:
        return self._crm_row(self._draw.choice(COMPANIES)) | {
            "change_id": change_id,
            "changed_at": self._moment(20),
            "change_type": self._draw.choice(["upsert", "upsert", "delete", "UPSERT"]),
            "row_id": self._hot(9, range(0, 450, 9)),
        }

    def _review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "usage_name": self._draw.choice(COMPANIES),
            "crm_name": self._draw.choice(COMPANIES),
            "same_company": self._draw.choice([None, True, False]),
            "reviewed_at": self._moment(13),
        }

    def _uploads(self, *exports: list[dict]) -> list[dict]:
        """Build two overlapping workbooks per export, plus a corrupt file, unknown kind, wrong kind and duplicate."""
        files = []
        for layout, rows in zip(LAYOUTS, exports):
            for chunk in (rows[:50], rows[30:]):
                cells = (
                    [row.get(column) for column in layout.columns] for row in chunk
                )
                files.append(
                    (
                        layout.kind,
                        build_workbook(sheet([layout.headers.values(), *cells])),
                    )
                )
        files += [
            ("usage", b"not a workbook"),
            ("invoices", files[0][1]),
            ("crm", files[0][1]),
            files[0],
        ]
        return [
            {
                "file_id": file_id,
                "uploaded_at": self._moment(1),
                "export_kind": kind,
                "content": content,
            }
            | {"file_name": f"office 1 {kind}.xlsx"}
            for file_id, (kind, content) in enumerate(files)
        ]

    def _hot(self, hot_value, other_values: Sequence):
        return (
            hot_value
            if self._draw.random() < 1 / 3
            else self._draw.choice(other_values)
        )

    def _list(self, items: Sequence) -> list | None:
        return (
            None
            if self._draw.random() < 0.2
            else self._draw.choices(items, k=self._draw.randrange(5))
        )

    def _moment(self, start_day: int) -> datetime:
        return datetime(2025, 5, start_day, tzinfo=UTC) + timedelta(
            hours=11.5 * self._draw.randrange(8)
        )
