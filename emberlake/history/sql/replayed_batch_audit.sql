WITH replays AS (
    SELECT skipped.delivery_id, batch_id, applied.delivery_id AS original_delivery_id
    FROM ${delivery_outcomes} AS skipped JOIN ${applied_deliveries} AS applied USING (batch_id)
    WHERE outcome = 'skipped'
), contents AS (
    SELECT delivery_id AS side, struct_pack(*COLUMNS(* EXCLUDE (delivery_id))) AS content
    FROM batch_rows
), tallies AS (
    SELECT replays.*, content,
        count(*) FILTER (side = delivery_id) AS in_replay,
        count(*) FILTER (side = original_delivery_id) AS in_original
    FROM replays LEFT JOIN contents ON side IN (delivery_id, original_delivery_id)
    GROUP BY ALL
)
SELECT delivery_id, batch_id, original_delivery_id,
    sum(in_replay)::BIGINT AS replay_records,
    sum(in_original)::BIGINT AS original_records,
    sum(greatest(in_replay - in_original, 0))::BIGINT AS only_in_replay,
    sum(greatest(in_original - in_replay, 0))::BIGINT AS only_in_original,
    bool_and(in_replay = in_original) AS same_content
FROM tallies
GROUP BY ALL
