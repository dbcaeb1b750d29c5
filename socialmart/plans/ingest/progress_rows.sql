-- Each page's record in the newest readable state document that has it.
WITH documents AS (
    SELECT file_id, try_cast(body AS JSON) AS doc
    FROM progress_files WHERE json_type(doc) = 'OBJECT'
),
buckets AS (
    SELECT file_id, 'Facebook' AS platform, doc -> 'facebook_pages' AS bucket FROM documents
    UNION ALL
    SELECT file_id, 'Instagram', doc -> 'instagram_pages' FROM documents
),
records AS (
    SELECT platform, e.key AS page, file_id, e.value AS record
    FROM buckets, json_each(bucket) e
    WHERE json_type(bucket) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY platform, e.key ORDER BY file_id DESC, e.id DESC) = 1
)
SELECT platform, page, file_id,
       coalesce((record -> 'completed')::VARCHAR = 'true', false) AS completed,
       if(json_type(record, 'posts_scraped') LIKE '%BIGINT',
          try_cast(record ->> 'posts_scraped' AS BIGINT), 0) AS posts_scraped,
       if(json_type(record, 'comments_scraped') LIKE '%BIGINT',
          try_cast(record ->> 'comments_scraped' AS BIGINT), 0) AS comments_scraped,
       coalesce(record ->> 'last_seen_post_id', '') AS last_seen_post_id,
       list_sort(list_distinct(list_filter(record ->> '$.scraped_post_ids[*]',
                                           lambda id: id <> ''))) AS scraped_post_ids,
       record ->> 'last_scraped_at' AS last_scraped_at
FROM records
