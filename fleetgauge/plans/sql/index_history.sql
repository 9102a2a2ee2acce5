-- The index history of the fleet load.
SELECT * EXCLUDE (load_kind) FROM index_histories WHERE load_kind = 'fleet'
