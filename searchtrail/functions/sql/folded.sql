trim(regexp_replace(lower($1), '[ \x09-\x0D]+', ' ', 'g'), ' ')
