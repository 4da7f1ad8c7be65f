-- Every date text of the decommissioning projects, with the moment that it names.
SELECT text,
       CASE WHEN regexp_matches(bare, '^0000|/0000|:6\d') THEN NULL
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')
            THEN try_strptime(bare, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S'])
            WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?( AM| PM)?)?')
            THEN try_strptime(bare, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S',
                                     '%m/%d/%Y %I:%M %p', '%m/%d/%Y %I:%M:%S %p']) END AS moment
FROM (SELECT text, trim(text, ' ') AS bare
      FROM (SELECT created_date AS text FROM decom UNION SELECT decom_date FROM decom))
