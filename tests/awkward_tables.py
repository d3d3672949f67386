"""Edge-case variants of the input tables. All injected values are synthetic test data."""

from __future__ import annotations

import duckdb

from deedworks.sources.schemas import INPUTS

EMPTY_TABLES_SQL = """
DELETE FROM price_paid; DELETE FROM price_paid_changes;
DELETE FROM price_paid_lines; DELETE FROM energy_certificates;
"""

EDGE_CASES_SQL = r"""
-- A third of all rows in one postcode, with a crowded block of house names and one busy address.
UPDATE price_paid SET postcode = (SELECT min(pcds) FROM postcode_directory), town_city = 'LONDON'
WHERE rowid % 3 = 0;
UPDATE price_paid
SET saon = NULL, paon = split_part(street, ' ', 1) || ' ' || chr((65 + rowid % 7)::INT)
WHERE rowid % 6 = 0;
UPDATE price_paid SET saon = NULL, paon = '1', street = 'HIGH STREET' WHERE rowid % 6 = 3;
UPDATE price_paid SET price = 250000, date_of_transfer = '2021-06-30' WHERE rowid % 12 = 3;
UPDATE energy_certificates c
SET postcode = s.postcode, address1 = lower(s.paon), address2 = s.street, address3 = NULL
FROM price_paid s WHERE c.rowid % 3 = 0 AND s.rowid = c.rowid * 2 + if(c.rowid % 12 = 0, 3, 0);
UPDATE energy_certificates SET address2 = address2 || 'x' WHERE rowid % 9 = 0;
UPDATE energy_certificates SET uprn = 7 WHERE rowid % 10 = 1;

UPDATE price_paid SET price = [0, -5, 1, 900000000000][1 + rowid // 101 % 4] WHERE rowid % 101 = 1;
UPDATE price_paid SET postcode = [NULL, '', '  ', 'ab1 2cd', 'AB1 2CD' || chr(10), 'É1 1AA',
                                  'AB1' || chr(160) || '2CD', 'A_1'][1 + rowid // 29 % 8]
WHERE rowid % 29 = 1;
UPDATE price_paid
SET paon = [NULL, '', '--', 'STRAßE 1', 'a_b', repeat('LONG NAME ', 120)][1 + rowid // 31 % 6],
    street = NULL, saon = NULL
WHERE rowid % 31 = 2;
UPDATE price_paid SET town_city = NULL WHERE rowid % 37 = 0;
UPDATE price_paid SET district = NULL WHERE rowid % 41 = 0;
UPDATE price_paid SET date_of_transfer =
    ['1960-02-29', '2019-12-31', '2020-01-01', '2026-01-04'][1 + rowid // 97 % 4]::DATE
WHERE rowid % 97 = 5;
UPDATE price_paid SET record_status_monthly_file_only = 'D' WHERE rowid % 200 = 7;

UPDATE energy_certificates
SET total_floor_area = ['NaN', 'Infinity', '0', '-3', NULL][1 + rowid // 13 % 5]::DOUBLE
WHERE rowid % 13 = 0;
UPDATE energy_certificates SET address1 = '--', address2 = NULL, address3 = NULL
WHERE rowid % 43 = 0;
UPDATE energy_certificates SET postcode = NULL WHERE rowid % 47 = 0;
UPDATE energy_certificates SET inspection_date = NULL WHERE rowid % 19 = 0;
UPDATE energy_certificates SET inspection_date = '2021-06-30' WHERE rowid % 24 = 0;
UPDATE energy_certificates SET floor_height = 2.4, floor_level = NULL, number_heated_rooms = NULL;
DELETE FROM energy_certificates
WHERE rowid NOT IN (SELECT min(rowid) FROM energy_certificates GROUP BY certificate_id);
INSERT INTO energy_certificates SELECT * FROM energy_certificates WHERE rowid % 5 = 0;

UPDATE postcode_directory SET oseast1m = oseast1m // 10000 * 10000 WHERE rowid % 4 = 0;
UPDATE postcode_directory SET osnrth1m = osnrth1m // 10000 * 10000 WHERE rowid % 6 = 0;
UPDATE postcode_directory SET oseast1m = [NULL, -1, 2000000000][1 + rowid // 11 % 3]
WHERE rowid % 11 = 5;
UPDATE postcode_directory SET rgn = NULL WHERE rowid % 17 = 3;
UPDATE price_paid_changes SET record_status_monthly_file_only = 'x' WHERE transaction_id LIKE '{1%';
INSERT INTO price_paid_changes SELECT * FROM price_paid_changes WHERE rowid % 3 = 0;
DELETE FROM inflation_rates WHERE month_text IN ('2021 MAR', '2021 APR');
UPDATE inflation_rates SET month_text = lower(month_text) WHERE rowid % 5 = 0;
INSERT INTO policy_rates VALUES ('not a date', 9.0), ('01 Jan 25', 4.0);
"""


def write(source: str, target, statements: str) -> str:
    """Load the input tables from ``source``, apply SQL statements and write them to ``target``."""
    with duckdb.connect() as connection:
        for name in INPUTS:
            connection.sql(
                f"CREATE TABLE {name} AS SELECT * FROM '{source}/{name}.parquet'"
            )
        connection.execute(statements)
        for name in INPUTS:
            connection.sql(f"COPY {name} TO '{target}/{name}.parquet'")
    return str(target)
