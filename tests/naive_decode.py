"""Plain-Python decoding of message records, row by row, used to check the Spark decoder."""
import datetime
import json

import pyarrow.parquet as pq

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)

class Pairs(list):
    pass

def hook(pairs):
    return Pairs(pairs)

def to_plain(x):
    if isinstance(x, Pairs):
        d = {}
        for k, v in x:
            d[k] = to_plain(v)
        return d
    if isinstance(x, list):
        return [to_plain(v) for v in x]
    return x

def key_parts(kt):
    if kt is None:
        return (None, None, None, False)
    s = kt.rstrip('/')
    p = s.split('/')
    if len(p) == 3:
        return (p[0], p[1], p[2], True)
    return ('', '', '', False)

def decode(path):
    return decode_rows(pq.read_table(path).to_pylist())


def decode_rows(t):
    recs = {}
    for r in t:
        recs[(r['partition'], r['offset'])] = r
    readings, quarantine = [], []
    for (p, o), r in recs.items():
        arr = (r['timestamp'] - EPOCH) // datetime.timedelta(milliseconds=1)
        kt = None if r['key'] is None else r['key'].decode('utf-8', 'replace')
        bt = None if r['value'] is None else r['value'].decode('utf-8', 'replace')
        reason = None
        if kt is None: reason = 'null_key'
        elif bt is None: reason = 'null_body'
        else:
            try:
                j = json.loads(bt, object_pairs_hook=hook)
                if not isinstance(j, Pairs): reason = 'bad_json'
            except Exception:
                reason = 'bad_json'
        if reason is None:
            top = dict(j)
            f = top.get('fields')
            if not isinstance(f, Pairs): reason = 'no_fields'
            else:
                for name, s in f:
                    if not isinstance(s, Pairs): reason = 'bad_sample'; break
                    sd = dict(s)
                    if 'time' not in sd or not isinstance(sd['time'], int) or isinstance(sd['time'], bool):
                        reason = 'bad_sample'; break
        if reason:
            quarantine.append((p, o, arr, kt, reason)); continue
        ten, tmpl, dev, valid = key_parts(kt)
        def txt(v):
            if v is None: return None
            if isinstance(v, str): return v
            return json.dumps(to_plain(v), separators=(',', ':'), ensure_ascii=False)
        entries = list(enumerate(f))
        last = {}
        for i, (name, s) in entries: last[name] = i
        for i, (name, s) in entries:
            if last[name] != i: continue
            sd = dict(s)
            v = sd.get('value')
            kind, l, d, b, st = 'null', None, None, None, None
            if isinstance(v, bool): kind, b = 'boolean', v
            elif isinstance(v, int): kind, l = 'long', v
            elif isinstance(v, float): kind, d = 'double', v
            elif isinstance(v, str): kind, st = 'string', v
            elif isinstance(v, (Pairs, list)): kind, st = 'json', txt(v)
            readings.append((p, o, i, arr, ten, tmpl, dev, txt(top.get('id')), txt(top.get('gateway')), txt(top.get('equipment')), 'up', name, sd['time'], kind, l, d, b, st))
    return readings, quarantine
