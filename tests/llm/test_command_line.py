import pyarrow.parquet as pq

from matchledger.llm.__main__ import main
from tests.llm.support import read_sample_rows


def test_writes_all_rows_of_named_query(spark, sample_folder, tmp_path):
    main(
        [
            "personal_data",
            "--tables",
            sample_folder,
            "--output",
            str(tmp_path / "spans"),
        ]
    )
    output = pq.read_table(tmp_path / "spans")
    assert output.num_rows == len(read_sample_rows(sample_folder, "documents"))
