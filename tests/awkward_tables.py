"""Small synthetic tables covering edge cases: missing values, duplicates, ties, unusual text and skewed keys."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from darlake.schema import AMENITY_FLAGS
from tests.support import listing

NAN = float("nan")
EDGE_CASE_CITIES = [
    "rabat",
    "Rabat ",
    "\xa0Fès",
    "Fe\N{COMBINING GRAVE ACCENT}s",
    "el-jadida",
    "M'DIQ",
    "فاس",
    "🏡ville",
]
CITIES = ["Rabat"] * 6 + EDGE_CASE_CITIES + [" ", "", None]
PROPERTY_TYPES = [
    "Villa",
    "VILLA",
    "villa ",
    "riad",
    "Local Commercial",
    "Studio",
    "Appartement",
    "",
    None,
]


def raw_listings(rng: random.Random) -> list[dict]:
    batches = [
        datetime(2024, 6, 1, 8) + timedelta(hours=7 * offset)
        for offset in (0, 0, 0, 1, 2, 3, 5, 9)
    ]
    rows = []
    for seq in range(1, 601):
        surface = float(rng.randrange(30, 220))
        edge_case_prices = [
            None,
            NAN,
            0.0,
            49_999.0,
            50_000.0,
            100_000.0,
            5e7,
            5e7 + 1,
            1e17,
        ]
        edge_case_surfaces = [
            None,
            NAN,
            0.0,
            9.0,
            10.0,
            64.0,
            10_000.0,
            10_001.0,
            50_001.0,
        ]
        row = listing(
            seq,
            batch_at=rng.choice(batches),
            source=rng.choice(
                ["portal_a", "portal_a", "portal_b", "portal_b", "portal_c"]
            ),
            id_annonce=rng.choice(["same", str(seq), "", None]),
            url=f"https://listings.example/{rng.choice([0, seq, rng.randrange(200)])}",
            titre=rng.choice(
                [f"Annonce {seq}"] * 6 + ["À vendre", "à vendre", "", None]
            ),
            description=rng.choice(
                ['Dit "calme",\r\nvue\\mer\n', " ", "\tN/A ", "a\rb", "", None]
            ),
            ville=rng.choice(CITIES),
            type_bien=rng.choice(PROPERTY_TYPES),
            prix=(
                rng.choice(edge_case_prices)
                if rng.random() < 0.2
                else surface * rng.randrange(7_000, 15_000)
            ),
            surface_m2=(
                rng.choice(edge_case_surfaces) if rng.random() < 0.2 else surface
            ),
            nb_chambres=rng.choice(["1", "2.0", "7+", "٣", "Studio", "", None]),
            nb_salles_bain=rng.choice(["1", "2", None]),
            etage=rng.choice(["RDC", "-1", "2ème", "4 sur 5", "x" * 51]),
            date_scraping=rng.choice([date(2024, 6, 1), date(2024, 5, 20), None]),
            **{flag: rng.choice([0, 0, 0, 1, 1, 1, None]) for flag in AMENITY_FLAGS},
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 3])
    # Add a batch that is empty after cleaning.
    rows.append(listing(601, batch_at=datetime(2024, 6, 9), prix=None, surface_m2=None))
    rng.shuffle(rows)
    return rows


def facts(rng: random.Random) -> list[dict]:
    return [
        {
            **listing(seq, id_annonce="i" * rng.choice([5, 100, 101])),
            "id": 3 * seq + 1,
            "prix": rng.choice(
                [
                    None,
                    Decimal(0),
                    Decimal(500_000),
                    Decimal(rng.randrange(10**7, 10**9)) / 100,
                ]
            ),
            "surface_m2": rng.choice(
                [
                    None,
                    Decimal(0),
                    Decimal(8),
                    Decimal(rng.randrange(2_000, 30_000)) / 100,
                ]
            ),
            "date_scraping": rng.choice(
                [None, *(date(2024, 5, day) for day in (1, 12, 13, 20))]
            ),
            **{flag: rng.choice([0, 1, 1, None]) for flag in AMENITY_FLAGS[:3]},
            # The last value in each list is an orphaned foreign key that must not be assigned to a new dimension member.
            "id_loc": rng.choice([None, 1, 1, 1, 2, 5, 7, 9]),
            "id_type": rng.choice([None, 1, 4, 5]),
            "id_source": rng.choice([None, 1, 2, 3]),
            "created_at": datetime(2024, 1, 1),
            "updated_at": rng.choice([datetime(2024, 2, 1), datetime(2030, 1, 1)]),
        }
        for seq in range(150)
    ]


def generate_training_log(rng: random.Random) -> dict[str, list[dict]]:
    timestamps = [datetime(2024, 3, day) for day in (1, 1, 2, 9)]

    def random_score() -> float | None:
        return rng.choice([None, NAN, 0.85, rng.uniform(-1, 1), rng.uniform(0.8, 1)])

    metrics = [
        {
            "run_id": run_id,
            "run_at": rng.choice(timestamps),
            "modele": (
                "solo" if run_id == 19 else rng.choice(["forest", "forest", "Forest"])
            ),
            "r2_score": random_score(),
            "rmse": random_score(),
            "mae": rng.choice([NAN, 150_000.0, 149_999.5]),
        }
        for run_id in range(1, 20)
    ]
    epochs = [
        {
            "epoch_id": epoch_id,
            "run_id": rng.randrange(10, 24),
            "run_at": timestamps[0],
            "modele": "forest",
        }
        | {
            "epoch": rng.randrange(1, 5),
            "n_trees": epoch_id,
            "accuracy": random_score(),
            "loss": random_score(),
        }
        for epoch_id in range(80)
    ]
    predictions = [
        {
            "prediction_id": prediction_id,
            "run_id": rng.choice([1, rng.randrange(19), 30]) if prediction_id else 19,
        }
        | {
            "predicted_at": timestamps[0],
            "surface_m2": random_score(),
            "ville": rng.choice(CITIES),
        }
        | {
            "prix_reel": rng.choice([0.0, 500_000.0, 800_000.0]),
            "prix_predit": rng.randrange(10**6) + 0.5,
        }
        for prediction_id in range(120)
    ]
    return {
        "model_metrics": metrics,
        "model_epochs": epochs,
        "predictions": predictions,
    }


def generate_all_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    locations = {
        1: ("Rabat", "Inconnu"),
        2: ("Rabat", "Agdal"),
        5: ("rabat", "Agdal"),
        7: ("Inconnu", "Inconnu"),
    }
    locations[8] = ("v" * 101, "Inconnu")
    return {
        "raw_listings": raw_listings(rng),
        "fact_annonces": facts(rng),
        "dim_localisation": [
            {"id_loc": key, "ville": city, "quartier": district}
            for key, (city, district) in locations.items()
        ],
        "dim_type_bien": [
            {"id_type": 1, "type_bien": "Villa"},
            {"id_type": 4, "type_bien": "Studio"},
        ],
        "dim_source": [
            {"id_source": 1, "site_source": "portal_a"},
            {"id_source": 2, "site_source": "Inconnu"},
        ],
        **generate_training_log(rng),
    }
