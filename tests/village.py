"""Synthetic test data for two municipalities, small enough to compute expected results by hand."""

from datetime import date, datetime

DAY = date(2020, 1, 1)
ACTIVE_DEFAULTS = {"active": True, "publishable": True, "reference_date": DAY}


def _rows(columns: str, *values: tuple, **defaults: object) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row)) for row in values]


BUILDING = _rows(
    "group_no kind kind_short wording descriptors", (2, "BATIMENT", "BAT", "B", "HN")
)

VILLAGE = {
    "areas": _rows(
        "area_code postcode municipality_code town_name former_name former_code",
        ("Z1", "01000", "01001", "ST JEAN"),
        ("Z2", "01100", "01001", "ST JEAN", "LE BOURG", "01009"),
        ("Z3", "01100", "01002", "VILLY CENTRE"),
        municipality_date=date(2019, 1, 1),
        **ACTIVE_DEFAULTS,
    ),
    "streets": _rows(
        "street_code area_code street_name descriptors street_type type_short",
        ("S1", "Z1", "RUE DU MOULIN", "VAN"),
        ("S2", "Z1", "RUE DU MOULINS", "VAN"),
        ("S3", "Z3", "AVENUE ST  PAUL", "VTN", "AVENUE", "AV"),
        ("S4", "Z3", "RUE ANNE ROUX", "VPN"),
        ("S5", "Z3", "RUE ANNE PONT PONT", "VPNN"),
        ("S6", "Z3", "RUE ANNE DU PONT", "VNAN", "RUE", "RU"),
        street_type="RUE",
        type_short="R",
        **ACTIVE_DEFAULTS,
    ),
    "addresses": _rows(
        "address_code address_level area_code street_code number_code site_code x y geo_class",
        ("S1", "STREET", "Z1", "S1", None, None, 700_000, 6_600_000, 4),
        ("C1", "COMPLEMENT", "Z1", "S2", "N2", "P2"),
        building=BUILDING,
        **ACTIVE_DEFAULTS,
    )
    + _rows(
        "address_code number_code area_code street_code parent_code site_code x y geo_class housenumber"
        " number_ext ext_short",
        ("N1", "N1", "Z1", "S1", "S1", "P1", 700_000, 6_600_000, 6, 1),
        ("N2", "N2", "Z1", "S1", "S1", "P1", 700_030, 6_600_040, 8, 9, "BIS", "B"),
        ("N3", "N3", "Z3", "S4", "S4", "P2", 1, 1, 2, 1),
        address_level="HOUSENUMBER",
        **ACTIVE_DEFAULTS,
    ),
    "address_changes": _rows(
        "change_id address_code movement changed_at address_level parent_code area_code x y geo_class",
        (
            1,
            "N1",
            "M",
            datetime(2024, 8, 1),
            "HOUSENUMBER",
            "S1",
            "Z1",
            700_010,
            6_600_000,
            7,
        ),
    ),
    "delivery_points": _rows(
        "point_id address_code geo_class boxes_standard boxes_other",
        (1, "N2", 8, 2, 1),
        (2, "N3", 2),
        (3, None, 8, 5),
        x=700_000,
        y=6_600_000,
        srid=2154,
        visible=True,
        point_state=1,
        modified_at=datetime(2024, 3, 1),
    ),
    "client_addresses": _rows(
        "row_id file_name street housenumber postcode municipality_code municipality_name geo_text geo_x",
        (
            1,
            "a",
            "r. du Moulin",
            "9 bis",
            "01000",
            None,
            "Saint-Jean",
            "point(700001 6600000)",
        ),
        (2, "a", " av  Moulins", "12-14", "99999", "01001", None, "46.5, 3"),
        (3, "b", None, None, "01000", None, "Villy Centr", None, "1,5"),
        (4, "b", None, None, None, None, None, None, "?"),
        geo_y="2",
        received_at=datetime(2024, 6, 1),
    ),
    "territory_lists": _rows(
        "vintage territory_code territory_name canton_code",
        (2023, "01001", "Saint-Jean", "0101"),
        (2023, "01009", "Le Bourg", "0101"),
        (2024, "01001", "Saint-Jean", "0101"),
        (2024, "01002", "Villy l'Été"),
        territory_level="COM",
        district_code="011",
        department_code="01",
        region_code="84",
    )
    + _rows(
        "vintage territory_level territory_code territory_name legal_form member_codes hub_code",
        (2023, "EPCI", "E1", "Val", "CC", ["01001", "01009"]),
        (2024, "EPCI", "E1", "Val", "CC", ["01002", "01001", "01003"]),
        (2024, "DEP", "01", "Ain"),
        (2024, "SITE", "P1", "Poste", None, None, "H1"),
    ),
    "boundaries": _rows(
        "vintage municipality_code population municipality_name",
        (2023, "01001", 80),
        (2023, "01002", 50),
        (2023, "01009", 20),
        (2024, "01001", 100, "Saint-Jean"),
        (2024, "01002", 50, "¼uilly"),
        department_code="01",
        region_code="84",
        srid=2154,
    ),
    "code_events": _rows(
        "code_before name_before",
        ("01009", "Le Bourg"),
        ("1001", "Saint-Jean"),
        event_kind="32",
        effective="2024-01-01",
        code_after="01001",
        name_after="Saint-Jean",
        type_before="COM",
        type_after="COM",
    ),
    "load_log": _rows(
        "run_id run_status data_end",
        (1, "SUCCESS", datetime(2023, 2, 1)),
        (2, "ERROR", datetime(2024, 1, 1)),
        (3, "SUCCESS", datetime(2022, 1, 1)),
        dataset="roads",
    ),
    "downloads": _rows(
        "download_id origin subject html",
        (
            1,
            "ATLAS",
            "01001",
            "Altitude minimum<td>200 m Altitude maximum\n<td>1 300 m",
        ),
        (2, "ATLAS", "01009", "Altitude minimum<td>-5 m Altitude maximum<td>250 m"),
        (3, "ENCYCLOPEDIA", "01002", "Min.&#160;9 m Max. 3 m"),
        (
            4,
            "CATALOGUE",
            "roads",
            '<a data-release="24"><a data-release="01/02/2023"> 2025',
        ),
        fetched_at=datetime(2024, 5, 1),
    ),
    "lexicon": _rows(
        "list_name term replacement",
        ("TITLE", "SAINT", "ST"),
        ("NAME", "PONT", "PT"),
        ("FIX_STREET", "RUE ANNE PONT PONT", "RUE ANNE PONT"),
    ),
    "territory_overrides": _rows(
        "override_id override_kind territory_code imposed",
        (1, "PARENT", "01002", "9"),
        (2, "NAME", "9", "Îles"),
    ),
}
