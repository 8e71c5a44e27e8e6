-- The features of the training set, one value per row.
-- uses: training_set
SELECT season, feature, value
FROM training_set
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('_(seed|last|mean|mean2|rank)$')))
