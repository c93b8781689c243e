-- uses: score_with_modifiers, _predictions, _verdicts
WITH guesses AS (
    SELECT verdict, unnest(['lexicon', 'modifiers', 'classifier']) AS scorer,
           unnest([plain.label, modified.title_sentiment_label, lower(predicted_sentiment)]) AS guess
    FROM _scored plain
    JOIN score_with_modifiers modified USING (event_id)
    JOIN _predictions ON item = event_id
    JOIN _verdicts USING (link)
    WHERE is_judged
), grid AS (
    SELECT scorer, unnest(['positive', 'neutral', 'negative']) AS label
    FROM (VALUES ('lexicon'), ('modifiers'), ('classifier')) scorers (scorer)
)
SELECT scorer, label,
       count(*) FILTER (verdict = label) AS verdict_count,
       count(*) FILTER (guess = label) AS predicted_count,
       count(*) FILTER (verdict = label AND guess = label) AS correct_count,
       correct_count / nullif(predicted_count, 0) AS precision,
       correct_count / nullif(verdict_count, 0) AS recall,
       2 * correct_count / nullif(predicted_count + verdict_count, 0) AS f1
FROM grid LEFT JOIN guesses USING (scorer)
GROUP BY scorer, label
