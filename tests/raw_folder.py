"""Small synthetic raw files in the publisher's source format."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SQUARE_WKT, trip
from tripflow.operators.trips import SOURCE_COLUMN_NAMES

ZONE_CSV = f'''OBJECTID,Shape_Leng,the_geom,zone,LocationID,borough
1,4.0,"{SQUARE_WKT}","Quay, ""Old""",1,Manhattan
2,,,Flats,2,Queens
'''


def write_month_file(output_dir: Path, month: str, num_rows: int, **overrides) -> None:
    """Write a monthly file of ``num_rows`` identical trips on the 3rd at 08:00, applying column ``overrides``."""
    row = trip(f"{month}-03 08:00")
    defaults = {
        source_name: pa.repeat(row[name], num_rows)
        for name, source_name in SOURCE_COLUMN_NAMES.items()
    }
    table = pa.table(defaults | {"airport_fee": pa.repeat(0.0, num_rows)} | overrides)
    pq.write_table(table, output_dir / f"taxi_trips_{month}.parquet")
