-- uses: average_precision
SELECT threshold, precision, recall, 2 * precision * recall / (precision + recall + 0.00000001) AS f1
FROM average_precision ORDER BY 2 * precision * recall / (precision + recall + 0.00000001) DESC, threshold LIMIT 1
