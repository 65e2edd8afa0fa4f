"""Small source tables in which nearly every row is an edge case. All names and corrupted text are synthetic."""

import random
from datetime import datetime, timedelta


def garble(text: str, times: int = 1, code_page: str = "latin-1") -> str:
    """Return the mojibake produced by decoding the UTF-8 bytes of ``text`` with a single-byte code page."""
    for _ in range(times):
        text = "".join(
            bytes([byte]).decode(code_page, "ignore") or chr(byte)
            for byte in text.encode()
        )
    return text


HOT_CUSTOMER_ID = 7_000_000_001
CUSTOMER_IDS = [HOT_CUSTOMER_ID, 0, -5, 2**63 - 1, *range(1, 25)]

NAMES = [
    None,
    "",
    "NA",
    " NA",
    "Ñandú",
    garble("Ñandú"),
    garble("Ñandú", 5, "cp1252"),
    garble("Peña") + " de Peña",
    "Bogot+a",
    "Rodri\U0001f33fguez",
    "Rodri\nguez",
    'dice "sí", y\\no',
    '"entre comillas"',
    "dos\r\nlíneas\ry más\n",
    "\\",
    "  con espacios\t",
    "“curvas” ‘y’ \x00control\x1a",
    "\ufeffN/A",
    "#uno",
    "�",
    "\U0001f33f",
    "largo " * 2000,
]
SEGMENTS = [
    "élite",
    " ÉLITE\u2003",
    garble("\xa0Élite"),
    "joven",
    "Joven\t",
    "pyme  sur",
    " NULL ",
    " NA ",
    " ",
    None,
]
FLAGS = [
    "1",
    "0",
    "1.0",
    "0.0",
    " 1",
    "1.7",
    "-0.5",
    "2",
    "si",
    "3e9",
    "2147483647.9",
    "",
    None,
]
REGIONS = ["Norte", "Norte", "Sur", garble("Cañón"), "Cañón", "NORTE ", "#N/A"]
PRODUCTS = ["cdt", "libranza", "hipotecario", "tarjeta credito"] * 8 + [
    "Libranza",
    "libranza\x1a",
    "Bogotá",
    *NAMES,
]
DATE_FORMATS = ["%d/%m/%Y", "%Y-%m-%d", "%d-%m-%Y 12:00"]
EDGE_CASE_DATES = [
    "30/12/2024",
    "1/1/2027",
    "29/02/2024",
    "29/02/2025",
    "08/09/2024 0:30",
    "2024-9-8T00:30:59",
    "\t5-3-2024 23:59 ",
    "01/01/0001",
    "10/10/1582",
    "31/12/9999 23:59:59",
    "01/01/0000",
    "5/3-2024",
    "5/3/24",
    "5/3/2024 24:00",
    "5/3/2024\n",
    "5/\x003/2024",
    "NULL",
    None,
]
EDGE_CASE_NUMBERS = ["0", "-0.0", "-64", "+.5", "8.", " 1E3\t"]
EDGE_CASE_NUMBERS += ["1e999", "1,000", "90d", "0x10", "inf", "NaN", "1\x7f6", "", None]

SAVED_FILTERS = [
    (1, None, None, None, None),
    (2, [2024, 2024, None], ["Norte", "Norte", None, "Oeste"], None, None),
    (3, None, None, ["élite", "Joven"], ["Crédito"]),
    (4, [2025], ["Sur", "Cañón"], ["élite", "joven"], ["Crédito", "Inversión"]),
    (5, None, [], None, None),
    (6, None, None, [None], None),
    (7, [1], None, None, None),
]

_HEADER = "id_cliente,fecha,producto,monto,ganancia,rentabilidad_tasa,sucursal_venta"
_PLAIN_FILE = (
    f"{_HEADER}\n1,3/1/2024,cdt,100,10,0.1,7\n1,03/01/2024,cdt,100,10,0.1,7\n".encode()
)
FILES = [
    _PLAIN_FILE,
    b"",
    b"\xef\xbb\xbf\r\n\n",
    _HEADER.encode(),
    _PLAIN_FILE.replace(b",", b";"),
    _PLAIN_FILE,
    b"id_cliente,fecha,canal\n1,3/1/2024,web\n",
    f"\n\n{_HEADER}\r\n\r\n2.0,4/1/2024,inversión,5,,NA,siete\r\n".encode("latin-1")
    + b"2.00,4/1/2024\r\n \r\n,,,,,,\r\n,,,,,,,",
    (
        '\ufeff" Monto ",CANAL,Fecha,producto,monto,ganancia,rentabilidad_tasa,sucursal_venta,ID_CLIENTE,canal,\n'
        '5,web,4/1/2024,inversión,9,,NA,siete,2\n"7","a,b",5/1/2024,"dice ""sí"",\r\n\ny\\",1,1,0.5,-3,3\n'
        '""\n8,,6/1/2024,fondo "alba",,,,1234567890123456789,123456789012345678\n'
    ).encode(),
    f'{_HEADER}\n4,7/1/2024,"{"nota, larga " * 20_000}",1,1,1,1\n'.encode(),
    _PLAIN_FILE,
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    city_ids = [None, *range(1, 9)]
    branch_ids = [None, *range(1, 8)]
    start = datetime(2024, 1, 1)

    def make_sale() -> tuple:
        sale_date = start + timedelta(days=choice([0, 330, 400]) + rng.randrange(70))
        return (
            (
                HOT_CUSTOMER_ID
                if rng.random() < 1 / 3
                else choice([*CUSTOMER_IDS, 404, 405, None])
            ),
            (
                choice(EDGE_CASE_DATES)
                if rng.random() < 0.15
                else sale_date.strftime(choice(DATE_FORMATS))
            ),
            choice(PRODUCTS),
            *[
                (
                    choice(EDGE_CASE_NUMBERS)
                    if rng.random() < 0.15
                    else str(rng.randrange(-3, 40) * 250)
                )
                for _ in range(2)
            ],
            choice(
                [None, "x", "0", "4"] + [str(step / 64) for step in range(1, 17)] * 3
            ),
            choice([*branch_ids, 404]),
        )

    def make_customer(key: int | None) -> tuple:
        return (
            key,
            choice(NAMES),
            choice(SEGMENTS),
            choice(FLAGS),
            choice([*city_ids, 404]),
        )

    def add_line_numbers(records: list[tuple]) -> list[tuple]:
        return [
            (line_no, *record)
            for line_no, record in zip(
                rng.sample(range(1, 10**12), len(records)), records
            )
        ]

    sales = [make_sale() for _ in range(700)]
    sales += (
        rng.choices(sales, k=80)
        + [(HOT_CUSTOMER_ID, "2/2/2024", "cdt", "500", "99750", "0.25", 1)] * 300
    )
    customers = [
        make_customer(key)
        for key in [None, None, *CUSTOMER_IDS, *rng.choices(CUSTOMER_IDS, k=12), 900]
    ]
    day_offsets = (-9, 20, 31, 45.5, 350, 420)
    timestamps = [
        start + timedelta(days=days, microseconds=micros)
        for days in day_offsets
        for micros in (0, 1)
    ]
    updated_ids = [HOT_CUSTOMER_ID] * 10 + [
        None,
        404,
        901,
        *rng.choices(CUSTOMER_IDS, k=20),
    ]
    updates = [
        (update_no, choice(timestamps), *make_customer(key))
        for update_no, key in enumerate(updated_ids)
    ]
    return {
        "raw_sales": add_line_numbers(
            [
                (*record, start + timedelta(days=rng.randrange(0, 800, 9)))
                for record in sales
            ]
        ),
        "raw_customers": [
            (0, HOT_CUSTOMER_ID, "Cuenta común", "élite", "1", 1),
            *add_line_numbers(customers),
        ],
        "raw_cities": [
            (0, 1, "Bogot+a", "Centro", "Norte"),
            *add_line_numbers(
                [
                    (key, choice(NAMES), choice(NAMES[:7]), choice(REGIONS))
                    for key in city_ids * 2
                ]
            ),
        ],
        "raw_branches": add_line_numbers(
            [
                (key, choice(NAMES[2:]), choice([*city_ids, 404]), choice(NAMES))
                for key in branch_ids * 2
            ]
        ),
        "customer_updates": [
            *updates,
            *updates[::4],
            (99, timestamps[-1], *customers[-1]),
        ],
        "legacy_sales": [],
        "legacy_customers": [],
        "saved_filters": SAVED_FILTERS,
        "sales_files": [
            (50 - index, f"lote_{index}.csv", start, content)
            for index, content in enumerate(FILES)
        ],
    }
