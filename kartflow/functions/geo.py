"""Address helpers: district names, zones inside free-text addresses."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from kartflow.functions.text import col_, title_case, trim_ws

# ISO 3166-2:BD district codes and the district names the courier expects.
DISTRICT_CODES = {
    "BD-01": "Bandarban",
    "BD-02": "Barguna",
    "BD-03": "Bogura",
    "BD-04": "Brahmanbaria",
    "BD-05": "Bagerhat",
    "BD-06": "Barishal",
    "BD-07": "Bhola",
    "BD-08": "Cumilla",
    "BD-09": "Chandpur",
    "BD-10": "Chattogram",
    "BD-11": "Cox's Bazar",
    "BD-12": "Chuadanga",
    "BD-13": "Dhaka",
    "BD-14": "Dinajpur",
    "BD-15": "Faridpur",
    "BD-16": "Feni",
    "BD-17": "Gopalganj",
    "BD-18": "Gazipur",
    "BD-19": "Gaibandha",
    "BD-20": "Habiganj",
    "BD-21": "Jamalpur",
    "BD-22": "Jashore",
    "BD-23": "Jhenaidah",
    "BD-24": "Joypurhat",
    "BD-25": "Jhalokathi",
    "BD-26": "Kishoreganj",
    "BD-27": "Khulna",
    "BD-28": "Kurigram",
    "BD-29": "Khagrachhari",
    "BD-30": "Kushtia",
    "BD-31": "Lakshmipur",
    "BD-32": "Lalmonirhat",
    "BD-33": "Manikganj",
    "BD-34": "Mymensingh",
    "BD-35": "Munshiganj",
    "BD-36": "Madaripur",
    "BD-37": "Magura",
    "BD-38": "Moulvibazar",
    "BD-39": "Meherpur",
    "BD-40": "Narayanganj",
    "BD-41": "Netrakona",
    "BD-42": "Narsingdi",
    "BD-43": "Narail",
    "BD-44": "Natore",
    "BD-45": "Chapai Nawabganj",
    "BD-46": "Nilphamari",
    "BD-47": "Noakhali",
    "BD-48": "Naogaon",
    "BD-49": "Pabna",
    "BD-50": "Pirojpur",
    "BD-51": "Patuakhali",
    "BD-52": "Panchagarh",
    "BD-53": "Rajbari",
    "BD-54": "Rajshahi",
    "BD-55": "Rangpur",
    "BD-56": "Rangamati",
    "BD-57": "Sherpur",
    "BD-58": "Satkhira",
    "BD-59": "Sirajganj",
    "BD-60": "Sylhet",
    "BD-61": "Sunamganj",
    "BD-62": "Shariatpur",
    "BD-63": "Tangail",
    "BD-64": "Thakurgaon",
}

# Spelling corrections by substring of the lower-cased city, first match wins:
# (keywords that must all occur, any one of which may be a tuple of spellings, result).
CITY_CORRECTIONS = [
    ([("brahmanbaria",)], "B. Baria"),
    ([("narsingdi", "narsinghdi")], "Narshingdi"),
    ([("bagura", "bogura")], "Bogra"),
    ([("chattogram",)], "Chittagong"),
    ([("cox",), ("bazar",)], "Cox's Bazar"),
    ([("chapainawabganj",)], "Chapainawabganj"),
]

# Delivery zones looked for in addresses, in priority order.
ZONES = [
    "Mirpur", "Uttara", "Gulshan", "Banani", "Dhanmondi", "Mohammadpur",
    "Badda", "Rampura", "Khilgaon", "Jatrabari", "Demra", "Hazaribagh",
    "Kamrangirchar", "Kotwali", "Lalbagh", "Motijheel", "Paltan", "Ramna",
    "Sabujbagh", "Shahbagh", "Sher-E-Bangla Nagar", "Sutrapur", "Tejgaon",
    "Tejgaon Industrial Area", "Uttara West", "Uttara East", "Pallabi",
    "Kafrul", "Cantonment", "Basundhara", "Baridhara", "Nikunja", "Khilkhet",
    "Bashundhara R/A", "Mohakhali", "Malibagh", "Moghbazar", "Farmgate",
    "Savar", "Gazipur", "Narayanganj", "Keraniganj", "Tongi", "Ashulia",
    "Pahartali", "Halishahar", "Patenga", "Bakalia", "Panchlaish", "Bayezid",
    "Chandgaon", "Double Mooring", "Khulshi",
]

# Cities looked for in an address when a parcel has no usable city, in order.
ADDRESS_CITIES = ["Dhaka", "Chittagong", "Chattogram", "Sylhet", "Khulna", "Rajshahi", "Barisal", "Rangpur"]


def _code_map() -> Column:
    pairs = [(code.replace("-", ""), name) for code, name in DISTRICT_CODES.items()]
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])


def normalize_city(c) -> Column:
    """Courier district name for a district code or a typed city name.

    ``BD-13``/``BD13`` -> Dhaka; then the spelling corrections; else title
    case.  Null or empty gives ''.
    """
    t = trim_ws(col_(c))
    low = F.lower(t)
    code = F.regexp_replace(F.upper(t), "-", "")
    expr = F.when(t.isNull() | (t == ""), F.lit("")).when(
        F.try_element_at(_code_map(), code).isNotNull(), F.try_element_at(_code_map(), code)
    )
    for groups, result in CITY_CORRECTIONS:
        cond = F.lit(True)
        for spellings in groups:
            any_of = F.lit(False)
            for s in spellings:
                any_of = any_of | low.contains(s)
            cond = cond & any_of
        expr = expr.when(cond, F.lit(result))
    return expr.otherwise(title_case(t))


def _word_pattern(phrase: str) -> str:
    return r"(?U)\b\Q" + phrase.lower() + r"\E\b"


def extract_zone(address, zones=None) -> Column:
    """First zone of ``zones`` (list order, not address order) found as a whole
    word in the lower-cased address; '' when none, or for null/empty/'nan'."""
    zones = ZONES if zones is None else zones
    a = F.lower(col_(address))
    found = F.coalesce(*[F.when(a.rlike(_word_pattern(z)), F.lit(z)) for z in zones], F.lit(""))
    blank = a.isNull() | (trim_ws(a) == "") | (a == "nan")
    return F.when(blank, F.lit("")).otherwise(found)


def city_in_address(address, default: str = "Dhaka", cities=None) -> Column:
    """First of ``cities`` contained (ignoring case) in the address, else ``default``."""
    cities = ADDRESS_CITIES if cities is None else cities
    a = F.lower(F.coalesce(col_(address), F.lit("")))
    return F.coalesce(*[F.when(a.contains(c.lower()), F.lit(c)) for c in cities], F.lit(default))
