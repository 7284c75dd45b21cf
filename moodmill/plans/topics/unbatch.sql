SELECT topic, partition_no, msg_offset, (generate_subscripts(sentences, 1) - 1)::INTEGER AS pos,
       unnest(sentences) AS sentence, unnest(labels) AS label, unnest(label_ids) AS label_id
FROM ({{parsed_messages}})
