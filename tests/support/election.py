"""Raw input files for a synthetic election with 14 vote rows and 200 votes."""

from dataclasses import dataclass
from pathlib import Path

from tests.support.documents import (
    count_document_xml,
    party_list_xml,
    station,
    write_files,
)
from tests.support.shapes import box, encode_geometry, write_geopackage

CITY_XML = count_document_xml(
    "0014",
    station(
        "0014::SB1",
        "Stembureau Kade 4 (postcode: 9733 AA)",
        party_list_xml(1, "Alfa", 110, 5, 0),
        party_list_xml(2, "Beta", 40, 5),
    ),
    station(
        "0014::SB2",
        "Stembureau Mobiel",
        party_list_xml(1, "Alfa", 0, 0, 0),
        party_list_xml(2, "Beta", 0, 0),
    ),
)

ISLAND_XML = count_document_xml(
    "0088",
    station(
        "0088::SB1",
        "Stembureau Dorpshuis (zaal 2) (postcode: 9166 LX)",
        party_list_xml(1, "Alfa", 20, 3, 1),
        party_list_xml(2, "Beta", 16),
    ),
    name="Eiland",
    region=("2", "West"),
)

OVERVIEW_CSV = """\
Kieskring;Politieke Groepering;Nr.;Roepnaam;Tussenvoegsel;Achternaam;Geslacht;Taal
alle;Alfa;1;Anna;;Bos;v;NL
alle;Alfa;1;Anna;;Bos;v;NL
alle;Alfa;2;Bram;van der;Meer;m;NL
alle;Alfa;3;;;Zonder;m;NL
2;Alfa;1;Fleur;;Schaduw;v;NL
1;Beta;1;Chloé;;Smit;v;NL
1;Beta;2;Daan;de;Wit;m;NL
2;Beta;1;Daan;de;Wit;m;NL
1;Gamma;1;Eva;NA;Kok;v;NL
"""

POSTCODE_FEATURES = [
    (1, "9733AA", 25, encode_geometry([box(237000, 584000, 237100, 584100)])),
    (2, "9166LX", -99997, encode_geometry([box(0, 0, 10, 10), box(1, 1, 3, 3)])),
    (5, "1000ZZ", 40, encode_geometry([box(0, 0, 2, 2)], [box(10, 0, 14, 4)])),
]


@dataclass(frozen=True)
class ElectionPaths:
    delivery: str
    staging: str
    candidates: str
    postcodes: str
    warehouse: str


def write_election(base_dir: Path) -> ElectionPaths:
    """Write the raw input files. The staging and warehouse directories are not created."""
    write_files(base_dir, {"candidates.csv": OVERVIEW_CSV})
    return ElectionPaths(
        delivery=write_files(
            base_dir / "counts",
            {"city.eml.xml": CITY_XML, "island.eml.xml": ISLAND_XML},
        ),
        staging=str(base_dir / "staging"),
        candidates=str(base_dir / "candidates.csv"),
        postcodes=write_geopackage(base_dir / "postcodes.gpkg", POSTCODE_FEATURES),
        warehouse=str(base_dir / "warehouse"),
    )
