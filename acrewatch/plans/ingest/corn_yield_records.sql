-- The records that give a corn yield in bushels per acre.
-- uses: load_yield_records
SELECT *
FROM load_yield_records
WHERE commodity_desc = 'CORN' AND statisticcat_desc = 'YIELD' AND unit_desc = 'BU / ACRE'
