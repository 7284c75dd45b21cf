WITH usable AS (SELECT topic, count(*) AS n FROM ({{usable_examples}}) GROUP BY topic)
SELECT topic, count(DISTINCT partition_no) AS n_partitions, count(*) AS n_messages,
       count_if(is_valid)::BIGINT AS n_valid, sum(n_examples)::BIGINT AS n_examples,
       coalesce(any_value(usable.n), 0) AS n_usable
FROM ({{parsed_messages}}) LEFT JOIN usable USING (topic)
GROUP BY topic
