WITH {{shared/best_geocodes}}
SELECT * FROM best
