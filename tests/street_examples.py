"""Real French street names, and a hand-written lexicon that covers them."""

from pathlib import Path

# Each row holds a street name, its per-word tags and an optional postal abbreviation.
_ROWS = [
    line.split("|")
    for line in Path(__file__).with_suffix(".txt").read_text().splitlines()
]

STREET_TAGS = {name: tags for name, tags, _ in _ROWS}
SHORT_STREETS = {name: short_name for name, _, short_name in _ROWS if short_name}

# Keywords by group, each followed by its abbreviation if it has one.
KEYWORDS = {
    "TYPE": """
        ALLEE>ALL, ANCIENNE ROUTE>ANCI ROUTE, AVENUE>AV, CHEMIN>CHEM, CHEMIN VICINAL>CHEM VICINAL,
        CORNICHE, GRANDE RUE, IMMEUBLE, IMPASSE>IMP, LIEU DIT>LD, LOTISSEMENT>LOT, PARC,
        PASSAGE A NIVEAU, PLACE>PL, QUARTIER>QUAR, ROND POINT, ROUTE>RTE, RUE>R, SQUARE>SQ, VOIE,
        ZONE ARTISANALE>ZA, ZONE D AMENAGEMENT CONCERTE""",
    "TITLE": """
        ABBAYE, ADJUDANT>ADJ, ANCIEN>ANCI, ANCIEN CHEMIN>ANCI CHEMIN, BAS, BOIS, CAMP,
        CENTRE COMMERCIAL, CHATEAU, CLOS, COTEAU, CROIX>CRX, DIVISION>DIV, DOCTEUR>DR,
        ECRIVAINS>ECRIV, EGLISE, FRANCAIS>FR, GARE, GRAND, GRANDS, HAUT, HAUT CHEMIN,
        INFANTERIE>INFANT, LIEUTENANT DE VAISSEAU>LTDV, MAISON>MAIS,
        MAISON FORESTIERE>MAIS FORESTIERE, MAS, NOTRE DAME>ND, PETIT, PORT, PRE, PRESIDENT>PDT,
        REGIMENT>RGT, RESTAURANT, SAINT>ST, SAINTE>STE, SOUS LIEUTENANT, SOUS PREFET, STATION,
        TERTRE>TRT, TOUR""",
    "NAME": "ANCIENS>ANC, COMBATTANTS>COMB, DEPARTEMENTAL>DEP, PROLONGEE>PROL",
    "GROUP1": "ENTREE>ENT",
    "GROUP2": "BATIMENT>BAT",
    "GROUP3": "RESIDENCE>RES",
}
FIRSTNAMES = ("DENIS", "FRANCOIS", "JEANNE", "JULIEN", "PIERRE", "ROMAIN", "VINCENT")
NAMES_THAT_LOOK_LIKE_NUMBERS = ("CM", "EVE", "MC")
CONTEXT_EXCEPTIONS = (("PIERRE", "A FEU", "N"), ("SOUS", "STATION", "N"))
