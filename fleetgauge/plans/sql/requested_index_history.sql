-- The index history of the load by request.
SELECT * EXCLUDE (load_kind) FROM index_histories WHERE load_kind = 'request'
